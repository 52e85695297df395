SELECT q.country_code, q.quota_month, q.quota_kbd, q.actual_kbd, n.production_kbd AS eia_production_kbd,
       q.actual_kbd - q.quota_kbd AS vs_quota_kbd,
       CASE WHEN q.actual_kbd IS NOT NULL THEN {{ratio:{{units:q.actual_kbd - q.quota_kbd|2}} * 100|{{units:q.quota_kbd|2}}|2}} END AS compliance_pct
FROM {{cte:_quota_table}} q
LEFT JOIN {{cte:_national_table}} n ON n.country_code = q.country_code AND n.production_month = q.quota_month
