SELECT user_id, email, full_name, is_active,
       coalesce(string_agg(DISTINCT role_name, ',' ORDER BY role_name), '') AS roles
FROM app_users LEFT JOIN app_user_roles USING (user_id)
GROUP BY user_id, email, full_name, is_active
