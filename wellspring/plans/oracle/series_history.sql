SELECT series_id, period, row_number() OVER w AS version, value, file_name AS from_file, lead(file_name) OVER w AS to_file
FROM (
    SELECT *, lag(value) OVER (PARTITION BY series_id, period ORDER BY file_first, line_id) AS earlier
    FROM (SELECT *, min(line_id) OVER (PARTITION BY file_name) AS file_first FROM (SELECT * REPLACE ({{dec:value|10|2}} AS value) FROM {{cte:clean_series}}))
)
WHERE earlier IS DISTINCT FROM value
WINDOW w AS (PARTITION BY series_id, period ORDER BY file_first, line_id)
