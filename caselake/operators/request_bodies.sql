-- Each request once, with its body as "form" if that is a JSON object.
SELECT DISTINCT *,
       CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            THEN TRY_CAST(body AS JSON) END AS form,
       coalesce(user_id IN (SELECT user_id FROM app_user_roles
                            WHERE role_name IN ('Staff', 'Admin')), false) AS may_write
FROM app_requests
