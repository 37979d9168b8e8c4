WITH keys (table_name, row_key, column_name, value) AS (
    SELECT 'client_records', client_id, 'client_id', client_id::VARCHAR FROM client_records
    UNION ALL SELECT 'staff_records', staff_id, 'staff_id', staff_id FROM staff_records
    UNION ALL SELECT 'service_events', service_id, 'service_id', service_id FROM service_events
    UNION ALL SELECT 'outcomes', outcome_id, 'outcome_id', outcome_id FROM outcomes
    UNION ALL SELECT 'client_services', client_service_id, 'client_service_id', client_service_id
              FROM client_services
    UNION ALL SELECT 'client_services', client_service_id, 'client_id,service_id,staff_id',
                     client_id || ',' || service_id || ',' || staff_id FROM client_services
    UNION ALL SELECT 'app_users', user_id, 'email', lower(email) FROM app_users
)
SELECT table_name, row_key, 'unique' AS rule, column_name,
       count(value) OVER (PARTITION BY table_name, column_name, value) AS n_sharing
FROM keys
QUALIFY n_sharing > 1
