WITH due AS (
    SELECT t.* FROM {{cte:_typed_fields}} t
    WHERE line_id IN (SELECT line_id FROM field_reports WHERE received_at <= (SELECT max(created_at) FROM field_store))
      AND line_id NOT IN (SELECT line_id FROM {{cte:constraint_check}})
    QUALIFY row_number() OVER (PARTITION BY production_month, field_name ORDER BY line_id DESC) = 1
),
pairs AS (
    SELECT d.production_month, d.field_name, d.line_id, s.id, s.production_kbd AS stored_production_kbd, d.production_kbd AS due_production_kbd,
           concat_ws(',', CASE WHEN d.operator IS DISTINCT FROM s.operator THEN 'operator' END, CASE WHEN d.crude_grade IS DISTINCT FROM s.crude_grade THEN 'crude_grade' END,
                     CASE WHEN d.production_kbd IS DISTINCT FROM s.production_kbd THEN 'production_kbd' END, CASE WHEN d.nameplate_kbd IS DISTINCT FROM s.nameplate_kbd THEN 'nameplate_kbd' END,
                     CASE WHEN d.shut_in_reason IS DISTINCT FROM s.shut_in_reason THEN 'shut_in_reason' END) AS changed
    FROM due d LEFT JOIN field_store s USING (production_month, field_name)
)
SELECT production_month, field_name, CASE WHEN id IS NULL THEN 'missing' ELSE 'outdated' END AS status, line_id, stored_production_kbd, due_production_kbd,
       CASE WHEN id IS NOT NULL THEN changed END AS changed
FROM pairs WHERE id IS NULL OR changed <> ''
