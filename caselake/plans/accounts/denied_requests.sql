WITH policy AS (${guarded_resources})
SELECT user_id, request_type, count(DISTINCT request_id) AS n_denied,
       timezone('UTC', min(received_at)) AS first_at, timezone('UTC', max(received_at)) AS last_at
FROM app_requests AS request
WHERE request_type IN (SELECT resource FROM policy)
  AND NOT EXISTS (SELECT 1 FROM app_user_roles AS held JOIN policy USING (role_name)
                  WHERE held.user_id = request.user_id AND resource = request.request_type)
GROUP BY user_id, request_type
