SELECT production_month, operator, CAST(production_kbd AS DECIMAL(20,3)) AS production_kbd,
       {{ratio:{{units:production_kbd|3}} * 100|{{units:sum(production_kbd) OVER (PARTITION BY production_month)|3}}|1}} AS share_pct,
       fields,
       rank() OVER (PARTITION BY production_month ORDER BY production_kbd DESC NULLS LAST) AS rank
FROM (
    SELECT production_month, operator, sum(production_kbd) AS production_kbd, count(DISTINCT field_name) AS fields
    FROM field_store GROUP BY production_month, operator
)
