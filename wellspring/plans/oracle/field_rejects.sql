SELECT line_id, report_file, reason, production_month, field_name, production_kbd
FROM {{cte:_field_lines}}
WHERE reason IS NOT NULL
