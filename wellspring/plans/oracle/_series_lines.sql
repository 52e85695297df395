-- Series lines with parsed period, numeric value and first failure before the duplicate check.
SELECT *,
       CASE WHEN period_date IS NULL THEN 'bad_date'
            WHEN num_value IS NULL THEN 'non_numeric'
            WHEN num_value < lo THEN 'too_low'
            WHEN num_value > hi THEN 'too_high' END AS reason
FROM (
    SELECT *, {{period:period}} AS period_date, {{numeric:value}} AS num_value,
           CASE WHEN starts_with(series_id, 'PX.') THEN 5.0 WHEN starts_with(series_id, 'PR.') THEN 100.0 END AS lo,
           CASE WHEN starts_with(series_id, 'PX.') THEN 250.0 WHEN starts_with(series_id, 'PR.') THEN 3000.0 END AS hi
    FROM series_rows
)
