SELECT period, value FROM {{cte:_landed}}
WHERE country_region_id = 'QNA' AND product_id = '53' AND activity_id = '1' AND period >= '2010-01'
ORDER BY period
