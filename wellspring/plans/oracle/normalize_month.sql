SELECT table_name, line_id, month_text, {{month:t}} AS month
FROM (
    SELECT DISTINCT 'field_reports' AS table_name, line_id, production_month AS month_text, {{strip:production_month}} AS t FROM field_reports
    UNION ALL
    SELECT 'quota_reports', line_id, quota_month, {{strip:quota_month}} FROM quota_reports
)
