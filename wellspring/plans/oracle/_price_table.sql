SELECT price_date, price_usd FROM (
    SELECT period AS price_date, {{dec:value|10|2}} AS price_usd,
           row_number() OVER (PARTITION BY period ORDER BY file_first DESC, line_id DESC) AS rn
    FROM (SELECT *, min(line_id) OVER (PARTITION BY file_name) AS file_first FROM {{cte:clean_series}})
    WHERE series_id = 'PX.B1.M'
) WHERE rn = 1
