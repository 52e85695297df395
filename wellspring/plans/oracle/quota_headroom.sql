SELECT q.country_code, q.quota_month, q.quota_kbd, n.production_kbd AS eia_production_kbd,
       q.quota_kbd - n.production_kbd AS headroom_kbd,
       coalesce(n.production_kbd > q.quota_kbd, false) AS over_quota,
       sum(CASE WHEN coalesce(n.production_kbd > q.quota_kbd, false) THEN 1 ELSE 0 END)
           OVER (PARTITION BY q.country_code ORDER BY q.quota_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS months_over_quota
FROM {{cte:_quota_table}} q
LEFT JOIN {{cte:_national_table}} n ON n.country_code = q.country_code AND n.production_month = q.quota_month
