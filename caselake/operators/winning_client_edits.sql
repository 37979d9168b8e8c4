-- Each client's latest valid edit.
SELECT *
FROM (${client_request_forms})
WHERE request_type = 'update_client' AND may_write
  AND client_id <> 0 AND client_id IN (SELECT client_id FROM client_records)
  AND external_client_key IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND (dob_text IS NULL OR dob IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY received_at DESC, request_id DESC) = 1
