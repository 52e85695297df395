SELECT line_id, upper({{strip:country_code}}) AS country_code, month AS quota_month,
       {{numeric:quota_kbd}} AS quota_kbd, {{numeric:actual_kbd}} AS actual_kbd
FROM (SELECT *, {{month:t}} AS month FROM (SELECT *, {{strip:quota_month}} AS t FROM quota_reports))
WHERE month IS NOT NULL
