SELECT line_id,
       CASE WHEN n IS NOT NULL AND p IS NOT NULL THEN CAST(greatest(n - p, 0) AS DECIMAL(10,3)) END AS shut_in_staged,
       CASE WHEN n IS NULL THEN NULL WHEN p IS NULL THEN 0.000 ELSE CAST(greatest(n - p, 0) AS DECIMAL(10,3)) END AS shut_in_stored
FROM (SELECT DISTINCT line_id, {{dec:production_kbd}} AS p, {{dec:nameplate_kbd}} AS n FROM {{cte:clean_fields}})
