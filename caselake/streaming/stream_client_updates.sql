SELECT client_id, external_client_key, first_name, last_name, dob, gender, housing_status,
       request_id,
       timezone('UTC', received_at) AS updated_at
FROM (${winning_client_edits})
