SELECT line_id,
       month AS production_month,
       {{title:field_name}} AS field_name,
       {{title:operator}} AS operator,
       {{title:crude_grade}} AS crude_grade,
       production AS production_kbd,
       nameplate AS nameplate_kbd,
       CASE WHEN nameplate IS NOT NULL AND production IS NOT NULL THEN greatest(nameplate - production, 0.0) END AS shut_in_kbd,
       coalesce({{strip:shut_in_reason}}, '') AS shut_in_reason
FROM {{cte:_field_lines}}
WHERE reason IS NULL
