WITH sent AS (
    SELECT *, CASE WHEN NOT headed THEN 'bad_header'
           WHEN len(f) <> 7 THEN 'malformed' END AS refusal
    FROM (${uploaded_fields})
    WHERE layout = 'contact' AND is_record
), judged AS (${judged_contact_forms})
SELECT file_id, line_no, status, new.* EXCLUDE (file_id, line_no)
FROM judged
LEFT JOIN (
    SELECT file_id, line_no,
           (SELECT coalesce(max(client_service_id), 0) FROM contacts)
               + row_number() OVER (ORDER BY file_id, line_no) AS client_service_id,
           client_id, program_id, staff_id, service_id, service_date, duration_minutes
    FROM judged
    WHERE status = 'accepted'
) AS new USING (file_id, line_no)
