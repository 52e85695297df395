SELECT country_code, n AS pairs,
       CASE WHEN n > 1 AND vx > 0 AND vy > 0 THEN round(CAST(cov AS DOUBLE) / (sqrt(CAST(vx AS DOUBLE)) * sqrt(CAST(vy AS DOUBLE))), 4) END AS corr
FROM (
    SELECT *, n * sxy - sx * sy AS cov, n * sxx - sx * sx AS vx, n * syy - sy * sy AS vy FROM (
        SELECT country_code, count(*) AS n, sum(production_kbd) AS sx, sum(brent_price_usd) AS sy,
               sum(production_kbd * brent_price_usd) AS sxy, sum(production_kbd * production_kbd) AS sxx,
               sum(brent_price_usd * brent_price_usd) AS syy
        FROM {{cte:_complete_rows}} GROUP BY country_code
    )
)
