SELECT * FROM {{cte:_field_averages_recent}}
ORDER BY avg_production_kbd DESC NULLS FIRST, field_name, operator, crude_grade
