WITH sent AS (
    SELECT request_id, received_at, request_type, form,
           nullif(form ->> 'email', '') AS email, nullif(form ->> 'full_name', '') AS full_name
    FROM (${request_bodies})
    WHERE request_type IN ('register', 'bootstrap_admin')
), judged AS (
    SELECT *, CASE
        WHEN form IS NULL THEN 'malformed'
        WHEN email IS NULL OR full_name IS NULL THEN 'missing'
        WHEN lower(email) IN (SELECT lower(email) FROM app_users)
          OR count(full_name) OVER (PARTITION BY lower(email) ORDER BY received_at, request_id) > 1
            THEN 'exists'
        ELSE 'accepted' END AS status
    FROM sent
)
SELECT request_id, status, new.* EXCLUDE (request_id)
FROM judged
LEFT JOIN (
    SELECT request_id,
           (SELECT coalesce(max(user_id), 0) FROM app_users)
               + row_number() OVER (ORDER BY received_at, request_id) AS user_id,
           email, full_name, if(request_type = 'register', 'Staff', 'Admin') AS role_name
    FROM judged
    WHERE status = 'accepted'
) AS new USING (request_id)
