WITH attempts AS (
    SELECT request_id, received_at,
           (SELECT min(account.user_id) FROM app_users AS account
            WHERE lower(account.email) = lower(nullif(form ->> 'email', ''))) AS user_id
    FROM (${request_bodies})
    WHERE request_type = 'login' AND (form -> 'password_ok')::VARCHAR = 'true'
), sign_ins AS (
    SELECT user_id, received_at AS signed_in_at, max(request_id) AS login_request_id
    FROM attempts JOIN app_users USING (user_id)
    WHERE is_active
    GROUP BY ALL
), requests AS (
    SELECT DISTINCT request_id, user_id, received_at FROM app_requests
    WHERE user_id IS NOT NULL AND request_type NOT IN ('login', 'register', 'bootstrap_admin')
)
SELECT request_id, requests.user_id, login_request_id,
       CASE WHEN login_request_id IS NULL THEN 'no_sign_in'
           WHEN epoch_us(received_at) - epoch_us(signed_in_at) >= 43200000000 THEN 'expired'
           ELSE 'covered' END AS status
FROM requests
ASOF LEFT JOIN sign_ins ON requests.user_id = sign_ins.user_id AND received_at >= signed_in_at
