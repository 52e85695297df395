-- Per country and month, the value of the last delivered file that kept it, at 2 places.
SELECT country_code, production_month, production_kbd FROM (
    SELECT regexp_extract(series_id, '^PR\.(.+)\.M$', 1) AS country_code, period AS production_month,
           {{dec:value|10|2}} AS production_kbd,
           row_number() OVER (PARTITION BY series_id, period ORDER BY file_first DESC, line_id DESC) AS rn
    FROM (SELECT *, min(line_id) OVER (PARTITION BY file_name) AS file_first FROM {{cte:clean_series}})
    WHERE regexp_matches(series_id, '^PR\..+\.M$')
) WHERE rn = 1
