SELECT country_code, quota_month, {{dec:quota_kbd|10|2}} AS quota_kbd, {{dec:actual_kbd|10|2}} AS actual_kbd FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, quota_month ORDER BY line_id DESC) AS rn FROM {{cte:clean_quotas}}
) WHERE rn = 1
