WITH totals AS (SELECT production_month AS month, coalesce(sum(production_kbd), 0) AS total FROM field_store GROUP BY 1),
compared AS (SELECT m.month, p.month AS earlier, p.total FROM totals m JOIN totals p ON m.month = p.month + INTERVAL 1 YEAR),
now AS (SELECT c.month, f.* FROM compared c JOIN field_store f ON f.production_month = c.month),
before AS (SELECT c.month, f.* FROM compared c JOIN field_store f ON f.production_month = c.earlier)
SELECT month AS production_month, field_name,
       CASE WHEN before.id IS NULL THEN 'started' WHEN now.id IS NULL THEN 'stopped' ELSE 'continuing' END AS status,
       coalesce(now.production_kbd, 0) AS production_kbd, coalesce(before.production_kbd, 0) AS prev_year_kbd,
       coalesce(now.production_kbd, 0) - coalesce(before.production_kbd, 0) AS change_kbd,
       (coalesce(now.production_kbd, 0) - coalesce(before.production_kbd, 0)) * 100.0 / nullif(total, 0) AS contribution_pct
FROM now FULL JOIN before USING (month, field_name) JOIN compared USING (month)
