WITH judged AS (${judged_contact_requests})
SELECT request_id, status, new.* EXCLUDE (request_id)
FROM judged
LEFT JOIN (
    SELECT request_id,
           (SELECT coalesce(max(client_service_id), 0) FROM contacts)
               + row_number() OVER (ORDER BY received_at, request_id) AS client_service_id,
           client_id, program_id, staff_id, service_id, service_date, duration_minutes, notes_ref
    FROM judged
    WHERE status = 'accepted'
) AS new USING (request_id)
