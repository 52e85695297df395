-- Records of every valid payload with their position; invalid bodies give no rows.
SELECT payload_id, route, request_key, fetched_at, i AS record_index,
       json_extract_string(r, '$.period') AS period,
       {{numeric:json_extract_string(r, '$.value')}} AS value,
       json_extract_string(r, '$.countryRegionId') AS country_region_id,
       json_extract_string(r, '$.productId') AS product_id,
       json_extract_string(r, '$.activityId') AS activity_id
FROM (
    SELECT payload_id, route, request_key, fetched_at,
           unnest(json_extract(body, '$.response.data[*]')) AS r,
           generate_subscripts(json_extract(body, '$.response.data[*]'), 1) AS i
    FROM {{cte:_valid_payloads}}
)
WHERE {{numeric:json_extract_string(r, '$.value')}} IS NOT NULL
