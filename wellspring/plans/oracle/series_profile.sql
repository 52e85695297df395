SELECT file_name, min(series_id) AS series_id, count(*) AS rows, min(period) AS first_period, max(period) AS last_period,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM {{cte:clean_series}}
GROUP BY file_name
