SELECT request_key, route, payload_id, period, value, country_region_id, product_id, activity_id FROM {{cte:_landed}}
