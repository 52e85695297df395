SELECT line_id, production_month, field_name, operator, crude_grade, production_kbd, nameplate_kbd, shut_in_kbd, shut_in_reason
FROM {{cte:_typed_fields}}
