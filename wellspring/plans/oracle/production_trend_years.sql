SELECT * FROM {{cte:monthly_production_price}} WHERE production_month BETWEEN DATE '2015-01-01' AND DATE '2025-12-31'
