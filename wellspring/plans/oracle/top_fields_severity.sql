SELECT field_name, operator, crude_grade, avg_production_kbd, avg_shut_in_pct,
       CASE WHEN coalesce(avg_shut_in_pct, 0) > 25 THEN 'high' WHEN coalesce(avg_shut_in_pct, 0) > 10 THEN 'medium' ELSE 'low' END AS severity,
       CASE WHEN coalesce(avg_shut_in_pct, 0) > 0 THEN printf('%.1f%%', avg_shut_in_pct) ELSE '—' END AS label
FROM (
    SELECT * FROM {{cte:_field_averages_recent}}
    ORDER BY avg_production_kbd DESC NULLS FIRST, field_name, operator, crude_grade LIMIT 7
)
