SELECT * FROM {{cte:quota_compliance}} WHERE quota_month BETWEEN DATE '2015-01-01' AND DATE '2025-12-31'
