SELECT count(*) AS rows, min(production_month) AS first_month, max(production_month) AS last_month,
       count(DISTINCT field_name) AS fields, count(*) FILTER (WHERE production_kbd IS NULL) AS missing_production
FROM {{cte:clean_fields}}
