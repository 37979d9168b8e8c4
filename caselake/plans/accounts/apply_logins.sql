WITH logins AS (
    SELECT received_at,
           (SELECT min(account.user_id) FROM app_users AS account
            WHERE lower(account.email) = lower(nullif(form ->> 'email', ''))) AS user_id
    FROM (${request_bodies})
    WHERE request_type = 'login' AND (form -> 'password_ok')::VARCHAR = 'true'
)
SELECT account.user_id,
       timezone('UTC', greatest(account.last_login_at, max(received_at))) AS last_login_at,
       count(received_at) AS n_logins
FROM app_users AS account LEFT JOIN logins ON logins.user_id = account.user_id AND is_active
GROUP BY account.user_id, account.last_login_at
