WITH edits AS (${winning_client_edits})
SELECT client_id, external_client_key, first_name, last_name, dob, gender, housing_status,
       request_id
FROM edits
UNION ALL
SELECT client_id, external_client_key, first_name, last_name, dob, gender, housing_status, NULL
FROM client_records ANTI JOIN edits USING (client_id)
