-- One stored-form row per clean line: 3-place decimals, stored shut-in, NULL for empty reasons.
SELECT line_id, production_month, field_name, operator, crude_grade, p AS production_kbd, n AS nameplate_kbd,
       CASE WHEN n IS NULL THEN NULL WHEN p IS NULL THEN 0.000 ELSE CAST(greatest(n - p, 0) AS DECIMAL(10,3)) END AS shut_in_kbd,
       nullif(shut_in_reason, '') AS shut_in_reason, production_kbd AS production_source, nameplate_kbd AS nameplate_source
FROM (SELECT DISTINCT *, {{dec:production_kbd}} AS p, {{dec:nameplate_kbd}} AS n FROM {{cte:clean_fields}})
