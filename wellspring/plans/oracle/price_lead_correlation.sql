WITH price AS (
    SELECT a.price_date AS month, (a.price_usd - b.price_usd) / b.price_usd AS x
    FROM {{cte:_price_table}} a JOIN {{cte:_price_table}} b ON a.price_date = b.price_date + INTERVAL 1 MONTH
),
national AS MATERIALIZED (SELECT * FROM {{cte:_national_table}}),
output AS (
    SELECT a.country_code, a.production_month AS month, (a.production_kbd - b.production_kbd) / b.production_kbd AS y
    FROM national a JOIN national b ON a.country_code = b.country_code AND a.production_month = b.production_month + INTERVAL 1 MONTH
)
SELECT c.country_code, CAST(l.lag AS INT) AS lag_months, count(x) AS pairs,
       CASE WHEN count(x) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM (SELECT DISTINCT country_code FROM national) c CROSS JOIN range(13) l(lag)
LEFT JOIN (SELECT * FROM output, range(13) r(lag) JOIN price ON true WHERE output.month = price.month + to_months(CAST(r.lag AS INT))) p
       ON p.country_code = c.country_code AND p.lag = l.lag
GROUP BY ALL
