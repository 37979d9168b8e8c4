SELECT request_id, client_id, program_id, staff_id, service_id, service_date, duration_minutes,
       notes_ref
FROM (${judged_contact_requests})
WHERE status = 'accepted'
