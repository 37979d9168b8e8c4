WITH judged AS (
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'unauthorized'
        WHEN form IS NULL THEN 'malformed'
        WHEN first_name IS NULL OR last_name IS NULL THEN 'missing'
        WHEN dob_text IS NOT NULL AND dob IS NULL THEN 'bad_date'
        ELSE 'accepted' END AS status
    FROM (${client_request_forms})
    WHERE request_type = 'create_client'
)
${numbered_client_requests}
