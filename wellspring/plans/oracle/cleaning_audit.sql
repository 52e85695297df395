WITH lines AS {{cte:_series_lines}},
     kept AS (SELECT file_name, count(*) AS kept FROM {{cte:clean_series}} GROUP BY file_name)
SELECT l.file_name, min(series_id) AS series_id, count(*) AS loaded,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'non_numeric') AS non_numeric,
       count(*) FILTER (WHERE reason = 'too_low') AS too_low,
       count(*) FILTER (WHERE reason = 'too_high') AS too_high,
       count(*) FILTER (WHERE reason IS NULL) - coalesce(max(k.kept), 0) AS duplicate,
       coalesce(max(k.kept), 0) AS kept
FROM lines l LEFT JOIN kept k ON k.file_name = l.file_name
GROUP BY l.file_name
