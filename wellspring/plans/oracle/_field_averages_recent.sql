-- Exact half-up averages: integer units of the sums over the counts.
SELECT field_name, operator, crude_grade,
       CAST({{ratio:{{units:sp|3}}|np * 1000|2}} AS DECIMAL(14,2)) AS avg_production_kbd,
       CAST({{ratio:{{units:ss|3}}|ns * 1000|2}} AS DECIMAL(14,2)) AS avg_shut_in_kbd,
       CAST({{ratio:{{units:sn|3}}|nn * 1000|2}} AS DECIMAL(14,2)) AS avg_nameplate_kbd,
       {{ratio:{{units:ss|3}} * nn * 100|{{units:sn|3}} * ns|1}} AS avg_shut_in_pct,
       months_reported
FROM (
    SELECT field_name, operator, crude_grade, sum(production_kbd) AS sp, count(production_kbd) AS np,
           sum(shut_in_kbd) AS ss, count(shut_in_kbd) AS ns, sum(nameplate_kbd) AS sn, count(nameplate_kbd) AS nn,
           count(*) AS months_reported
    FROM field_store WHERE production_month >= DATE '2023-06-01'
    GROUP BY field_name, operator, crude_grade
)
