SELECT payload_id, period, value FROM {{cte:_payload_records}} ORDER BY payload_id, period
