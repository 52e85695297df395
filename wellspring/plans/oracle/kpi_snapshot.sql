WITH p AS (
    SELECT * FROM {{cte:monthly_production_price}}
    WHERE country_code = 'QNA' AND production_kbd IS NOT NULL AND production_month BETWEEN DATE '2015-01-01' AND DATE '2025-12-31'
    ORDER BY production_month DESC LIMIT 1
), q AS (
    SELECT * FROM {{cte:quota_compliance}} WHERE country_code = 'QNA' AND actual_kbd IS NOT NULL ORDER BY quota_month DESC LIMIT 1
), s AS (
    SELECT * FROM {{cte:national_shut_in_monthly}}
    WHERE total_shutin_kbd IS NOT NULL AND production_month BETWEEN DATE '2015-01-01' AND DATE '2025-12-31'
    ORDER BY production_month DESC LIMIT 1
)
SELECT p.production_month, p.production_kbd, CASE WHEN p.production_month IS NOT NULL THEN coalesce(p.yoy_change_pct, 0.0) END AS yoy_change_pct,
       nullif(p.brent_price_usd, 0) AS brent_price_usd,
       q.quota_month, q.actual_kbd, q.compliance_pct,
       s.production_month AS shutin_month, s.total_shutin_kbd, s.national_shutin_pct
FROM (SELECT 1 AS k) one
LEFT JOIN p ON true LEFT JOIN q ON true LEFT JOIN s ON true
