WITH sent AS (
    SELECT * EXCLUDE (client_id), lower(external_client_key) AS match_key
    FROM (${client_request_forms})
    WHERE request_type = 'create_client' AND (dob_text IS NULL OR dob IS NOT NULL)
      AND external_client_key IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_key
                               ORDER BY received_at DESC, request_id DESC) = 1
), known AS (
    SELECT client_id, lower(trim(external_client_key, ${white_space})) AS match_key,
           [external_client_key, first_name, last_name, dob::VARCHAR, gender, housing_status]
               AS fields
    FROM client_records
    QUALIFY client_id = min(client_id) OVER (PARTITION BY match_key)
)
SELECT match_key,
       coalesce(known.client_id, (SELECT coalesce(max(client_id), 0) FROM client_records)
           + row_number() OVER (PARTITION BY known.client_id ORDER BY request_id)) AS client_id,
       CASE WHEN known.client_id IS NULL THEN 'inserted'
            WHEN fields IS NOT DISTINCT FROM
                [external_client_key, first_name, last_name, dob::VARCHAR, gender, housing_status]
                THEN 'unchanged'
            ELSE 'updated' END AS change,
       external_client_key, first_name, last_name, dob, gender, housing_status
FROM sent LEFT JOIN known USING (match_key)
