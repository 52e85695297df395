-- Every field report line with its parsed month, numeric measures and first failure.
SELECT *,
       CASE WHEN month IS NULL THEN 'bad_month'
            WHEN field_name IS NULL THEN 'no_field_name'
            WHEN production IS NULL THEN 'bad_production'
            WHEN production < 0 OR production > 2000 THEN 'production_out_of_range' END AS reason
FROM (
    SELECT *, {{month:month_text}} AS month,
           {{numeric:production_kbd}} AS production,
           {{numeric:nameplate_kbd}} AS nameplate
    FROM (SELECT *, {{strip:production_month}} AS month_text FROM field_reports)
)
