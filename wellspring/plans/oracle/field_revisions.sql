SELECT production_month, field_name, count(DISTINCT line_id) AS reports,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       arg_min(production_kbd, line_id) AS first_production, arg_max(production_kbd, line_id) AS last_production,
       arg_max(production_kbd, line_id) - arg_min(production_kbd, line_id) AS change_kbd
FROM {{cte:clean_fields}}
GROUP BY production_month, field_name
HAVING count(DISTINCT line_id) >= 2
