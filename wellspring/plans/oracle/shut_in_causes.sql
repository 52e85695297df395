WITH offline AS (SELECT *, nullif(lower({{strip:shut_in_reason}}), '') AS cause FROM field_store WHERE shut_in_kbd > 0),
causes AS (SELECT production_month, cause, sum(shut_in_kbd) AS kbd, count(DISTINCT field_name) AS fields FROM offline GROUP BY ALL),
shares AS (SELECT *, sum(kbd) OVER (PARTITION BY production_month) AS total FROM causes)
SELECT production_month, cause, CAST(kbd AS DECIMAL(20,3)) AS shut_in_kbd, fields, {{ratio:kbd * 100000|total * 1000|1}} AS share_pct FROM shares
