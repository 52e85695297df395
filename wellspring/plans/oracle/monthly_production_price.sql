SELECT country_code, production_month, production_kbd, brent_price_usd, prev AS production_kbd_prev_year,
       {{ratio:{{units:production_kbd - prev|2}} * 100|{{units:prev|2}}|2}} AS yoy_change_pct
FROM (
    SELECT n.country_code, n.production_month, n.production_kbd, p.price_usd AS brent_price_usd,
           lag(n.production_kbd, 12) OVER (PARTITION BY n.country_code ORDER BY n.production_month) AS prev
    FROM {{cte:_national_table}} n LEFT JOIN {{cte:_price_table}} p ON date_trunc('month', p.price_date) = n.production_month
)
