SELECT DISTINCT line_id, coalesce({{strip:shut_in_reason}}, '') AS staged_reason, nullif(coalesce({{strip:shut_in_reason}}, ''), '') AS stored_reason
FROM field_reports
