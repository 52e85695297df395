SELECT production_month, CAST(sum(production_kbd) AS DECIMAL(20,3)) AS total_production_kbd,
       CAST(sum(nameplate_kbd) AS DECIMAL(20,3)) AS total_nameplate_kbd, CAST(sum(shut_in_kbd) AS DECIMAL(20,3)) AS total_shutin_kbd,
       count(DISTINCT field_name) AS fields_reporting
FROM field_store GROUP BY production_month
