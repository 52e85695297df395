WITH t AS {{cte:_typed_fields}}
SELECT DISTINCT line_id, column_name, rule FROM (
    SELECT line_id, 'production_month' AS column_name, 'not_null' AS rule FROM t WHERE production_month IS NULL
    UNION ALL SELECT line_id, 'field_name', 'not_null' FROM t WHERE field_name IS NULL
    UNION ALL SELECT line_id, 'field_name', 'too_long' FROM t WHERE length(field_name) > 100
    UNION ALL SELECT line_id, 'operator', 'too_long' FROM t WHERE length(operator) > 100
    UNION ALL SELECT line_id, 'crude_grade', 'too_long' FROM t WHERE length(crude_grade) > 50
    UNION ALL SELECT line_id, 'shut_in_reason', 'too_long' FROM t WHERE length(shut_in_reason) > 200
    UNION ALL SELECT line_id, 'production_kbd', 'overflow' FROM t WHERE abs(round(production_source, 3)) >= 1e7
    UNION ALL SELECT line_id, 'nameplate_kbd', 'overflow' FROM t WHERE abs(round(nameplate_source, 3)) >= 1e7
    UNION ALL SELECT line_id, 'shut_in_kbd', 'overflow' FROM t
        WHERE nameplate_source IS NOT NULL AND abs(round(greatest(nameplate_source - coalesce(production_source, 0), 0), 3)) >= 1e7
)
