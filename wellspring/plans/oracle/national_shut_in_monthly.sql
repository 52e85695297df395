SELECT production_month,
       CAST(round(sp, 2) AS DECIMAL(20,2)) AS total_production_kbd,
       CAST(round(sn, 2) AS DECIMAL(20,2)) AS total_nameplate_kbd,
       CAST(round(ss, 2) AS DECIMAL(20,2)) AS total_shutin_kbd,
       {{ratio:{{units:ss|3}} * 100|{{units:sn|3}}|1}} AS national_shutin_pct,
       fields_reporting
FROM (
    SELECT production_month, sum(production_kbd) AS sp, sum(nameplate_kbd) AS sn, sum(shut_in_kbd) AS ss,
           count(DISTINCT field_name) AS fields_reporting
    FROM field_store WHERE nameplate_kbd IS NOT NULL GROUP BY production_month
)
