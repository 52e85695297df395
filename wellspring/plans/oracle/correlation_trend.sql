SELECT *, CASE WHEN rolling_12m_corr >= 0.5 THEN 'strong_positive' WHEN rolling_12m_corr <= -0.5 THEN 'strong_negative' ELSE 'weak' END AS strength
FROM {{cte:price_production_rolling}}
WHERE production_month BETWEEN DATE '2015-01-01' AND DATE '2025-12-31' AND rolling_12m_corr IS NOT NULL
