-- Every calendar month between the first and last usable one of a field, less the usable ones, in runs.
WITH lines AS (
    SELECT {{title:nfc_normalize(field_name)}} AS field_name, month, reason FROM {{cte:_field_lines}}
    WHERE reason IS NULL OR reason IN ('bad_production', 'production_out_of_range')
),
usable AS (SELECT DISTINCT field_name, month FROM lines WHERE reason IS NULL),
calendar AS (
    SELECT field_name, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM usable GROUP BY field_name
),
missing AS (SELECT *, (field_name, month) IN (SELECT (field_name, month) FROM lines) AS rejected FROM (SELECT * FROM calendar EXCEPT SELECT * FROM usable)),
numbered AS (SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY field_name ORDER BY month) AS run FROM missing)
SELECT field_name, min(month) AS gap_start, max(month) AS gap_end, count(*) AS months, count(*) FILTER (WHERE rejected) AS months_rejected
FROM numbered GROUP BY field_name, run
