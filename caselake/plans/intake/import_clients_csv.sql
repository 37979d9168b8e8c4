WITH judged AS (
    SELECT *, TRY_CAST(regexp_extract(f[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS dob, CASE
        WHEN NOT headed THEN 'bad_header'
        WHEN len(f) <> 6 THEN 'malformed'
        WHEN f[2] IS NULL OR f[3] IS NULL THEN 'missing'
        WHEN f[4] IS NOT NULL AND dob IS NULL THEN 'bad_date'
        ELSE 'accepted' END AS status
    FROM (${uploaded_fields})
    WHERE layout = 'client' AND is_record
)
SELECT file_id, line_no, status, new.* EXCLUDE (file_id, line_no)
FROM judged
LEFT JOIN (
    SELECT file_id, line_no,
           (SELECT coalesce(max(client_id), 0) FROM client_records)
               + row_number() OVER (ORDER BY file_id, line_no) AS client_id,
           f[1] AS external_client_key, f[2] AS first_name, f[3] AS last_name, dob,
           f[5] AS gender, f[6] AS housing_status
    FROM judged
    WHERE status = 'accepted'
) AS new USING (file_id, line_no)
