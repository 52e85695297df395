SELECT production_month, field_name, operator, crude_grade, production_kbd, nameplate_kbd, shut_in_kbd, shut_in_reason,
       {{ratio:{{units:shut_in_kbd|3}} * 100|{{units:nameplate_kbd|3}}|1}} AS shut_in_pct
FROM field_store WHERE shut_in_kbd > 0
ORDER BY production_month DESC, shut_in_kbd DESC, field_name
