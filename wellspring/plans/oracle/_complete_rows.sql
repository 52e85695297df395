SELECT * FROM {{cte:monthly_production_price}} WHERE production_kbd IS NOT NULL AND brent_price_usd IS NOT NULL
