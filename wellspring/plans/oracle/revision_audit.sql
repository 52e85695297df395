WITH lines AS (
    SELECT DISTINCT line_id, report_file, month AS production_month, {{title:field_name}} AS field_name, production AS production_kbd
    FROM {{cte:_field_lines}} WHERE reason IS NULL
), first AS (
    SELECT production_month, field_name, min(line_id) AS first_line, arg_min(production_kbd, line_id) AS first_production
    FROM lines GROUP BY production_month, field_name
)
SELECT report_file, count(*) AS lines,
       count(*) FILTER (WHERE line_id > first_line) AS revising_lines,
       sum(CASE WHEN line_id > first_line THEN production_kbd - first_production END) AS net_change_kbd
FROM lines JOIN first USING (production_month, field_name)
GROUP BY report_file
