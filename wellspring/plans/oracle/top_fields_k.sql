SELECT * FROM (
    SELECT * FROM {{cte:_field_averages_recent}}
    ORDER BY avg_production_kbd DESC NULLS FIRST, field_name, operator, crude_grade LIMIT 10
) ORDER BY avg_production_kbd ASC NULLS LAST, field_name DESC
