-- Each selected key's landed records are one raw file, cleaned by the series rules in record order.
WITH lines AS (
    SELECT CASE WHEN request_key = 'PX.B1.M' THEN 'PX.B1.M' ELSE regexp_extract(request_key, '^([A-Z]+)/53/1$', 1) END AS series_key,
           CASE WHEN request_key = 'PX.B1.M' THEN 5.0 ELSE 100.0 END AS lo,
           CASE WHEN request_key = 'PX.B1.M' THEN 250.0 ELSE 3000.0 END AS hi,
           record_index, {{period:period}} AS month, value
    FROM {{cte:_landed}}
    WHERE request_key = 'PX.B1.M' OR regexp_matches(request_key, '^[A-Z]+/53/1$')
)
SELECT series_key, month, {{dec:value|10|2}} AS value, 'EIA' AS source FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key, month ORDER BY record_index) AS rn
    FROM lines WHERE month IS NOT NULL AND value BETWEEN lo AND hi
) WHERE rn = 1
