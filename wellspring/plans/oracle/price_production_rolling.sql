-- Pearson r from exact decimal sums over the frame; NULL for one row or a zero variance.
SELECT country_code, production_month, production_kbd, brent_price_usd,
       CASE WHEN n > 1 AND vx > 0 AND vy > 0 THEN round(CAST(cov AS DOUBLE) / (sqrt(CAST(vx AS DOUBLE)) * sqrt(CAST(vy AS DOUBLE))), 4) END AS rolling_12m_corr
FROM (
    SELECT *, n * sxy - sx * sy AS cov, n * sxx - sx * sx AS vx, n * syy - sy * sy AS vy FROM (
        SELECT country_code, production_month, production_kbd, brent_price_usd,
               count(*) OVER w AS n, sum(production_kbd) OVER w AS sx, sum(brent_price_usd) OVER w AS sy,
               sum(production_kbd * brent_price_usd) OVER w AS sxy, sum(production_kbd * production_kbd) OVER w AS sxx,
               sum(brent_price_usd * brent_price_usd) OVER w AS syy
        FROM {{cte:_complete_rows}}
        WINDOW w AS (PARTITION BY country_code ORDER BY production_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
    )
)
