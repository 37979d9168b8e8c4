-- Reads "judged": create requests with their status.
SELECT request_id, status, new.* EXCLUDE (request_id)
FROM judged
LEFT JOIN (
    SELECT request_id,
           (SELECT coalesce(max(client_id), 0) FROM client_records)
               + row_number() OVER (ORDER BY received_at, request_id) AS client_id,
           external_client_key, first_name, last_name, dob, gender, housing_status
    FROM judged
    WHERE status = 'accepted'
) AS new USING (request_id)
