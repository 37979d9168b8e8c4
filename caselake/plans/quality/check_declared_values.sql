SELECT table_name, row_key, 'declared_value' AS rule, column_name, bad_value
FROM (
    SELECT 'client_records', client_id, 'gender', gender FROM client_records
    WHERE lower(gender) NOT IN ('male', 'female', 'nonbinary', 'other', 'prefer not to say')
    UNION ALL SELECT 'client_records', client_id, 'housing_status', housing_status
              FROM client_records
    WHERE lower(housing_status) NOT IN ('unhoused', 'shelter', 'transitional', 'permanent', 'other')
    UNION ALL SELECT 'staff_records', staff_id, 'role', role FROM staff_records
    WHERE lower(role) NOT IN ('case manager', 'peer specialist', 'clinician', 'housing specialist',
                              'supervisor', 'admin')
    UNION ALL SELECT 'service_events', service_id, 'service_type', service_type
              FROM (${typed_events})
    WHERE position IS NULL AND service_type IS NOT NULL
) AS findings (table_name, row_key, column_name, bad_value)
