WITH reports AS (
    SELECT client_id, received_at, request_id,
           lower(nullif(trim(housing_status, ${white_space}), '')) AS housing_status
    FROM (
        SELECT client_id, received_at, request_id, form ->> 'housing_status' AS housing_status
        FROM (${request_bodies}) SEMI JOIN client_records USING (client_id)
        WHERE request_type = 'update_client' AND form IS NOT NULL
        UNION ALL
        SELECT client_id, NULL, NULL, housing_status FROM client_records
    )
), changes AS (
    SELECT * FROM reports
    QUALIFY request_id IS NULL OR housing_status IS DISTINCT FROM lag(housing_status)
        OVER (PARTITION BY client_id ORDER BY received_at NULLS FIRST, request_id)
)
SELECT client_id, row_number() OVER history::INT AS version_no, housing_status,
       timezone('UTC', received_at) AS valid_from,
       timezone('UTC', lead(received_at) OVER history) AS valid_to
FROM changes
WINDOW history AS (PARTITION BY client_id ORDER BY received_at NULLS FIRST, request_id)
