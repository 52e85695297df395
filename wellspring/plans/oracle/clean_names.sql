SELECT DISTINCT line_id, {{title:field_name}} AS field_name, {{title:operator}} AS operator, {{title:crude_grade}} AS crude_grade
FROM field_reports
