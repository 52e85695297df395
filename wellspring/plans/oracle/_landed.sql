SELECT r.* FROM {{cte:_payload_records}} r
JOIN (SELECT request_key, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id FROM {{cte:_valid_payloads}} GROUP BY request_key) n
  ON n.request_key = r.request_key AND n.payload_id = r.payload_id
