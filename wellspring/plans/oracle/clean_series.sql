SELECT file_name, series_id, period_date AS period, num_value AS value, line_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, period_date ORDER BY line_id) AS rn
    FROM {{cte:_series_lines}} WHERE reason IS NULL
)
WHERE rn = 1
