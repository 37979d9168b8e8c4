WITH failures AS (
    SELECT lower(form ->> 'email') AS email,
           time_bucket(INTERVAL 5 MINUTE, timezone('UTC', received_at))
               - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
    FROM (${request_bodies})
    WHERE request_type = 'login' AND (form -> 'password_ok')::VARCHAR = 'false'
)
SELECT email, window_start, count(*) AS n_failures
FROM failures
WHERE email <> ''
GROUP BY email, window_start
HAVING n_failures >= 5
