SELECT DISTINCT line_id, production_kbd AS production_text, {{numeric:production_kbd}} AS production_value,
       nameplate_kbd AS nameplate_text, {{numeric:nameplate_kbd}} AS nameplate_value
FROM field_reports
