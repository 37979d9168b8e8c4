SELECT resource, user_id, email,
       string_agg(DISTINCT role_name, ',' ORDER BY role_name) AS granted_by
FROM app_users JOIN app_user_roles USING (user_id) JOIN (${guarded_resources}) USING (role_name)
WHERE is_active
GROUP BY resource, user_id, email
