SELECT * FROM series_payloads
WHERE body IS NOT NULL AND json_valid(body)
  AND json_type(body, '$.response.data') = 'ARRAY' AND json_array_length(body, '$.response.data') > 0
