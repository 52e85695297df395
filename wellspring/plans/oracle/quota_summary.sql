SELECT country_code, count(*) AS rows, min(quota_month) AS first_month, max(quota_month) AS last_month,
       avg(CASE WHEN quota_kbd <> 0 AND actual_kbd IS NOT NULL THEN (actual_kbd / quota_kbd - 1) * 100 END) AS avg_compliance_pct
FROM {{cte:clean_quotas}}
GROUP BY country_code
