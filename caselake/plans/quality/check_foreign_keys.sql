WITH ids (table_name, row_key, column_name, missing_id, parent) AS (
    SELECT 'outcomes', outcome_id, 'client_id', client_id, 'client' FROM outcomes
    UNION ALL
    SELECT 'client_services', client_service_id, unnest(['client_id', 'service_id', 'staff_id']),
           unnest([client_id, service_id, staff_id]), unnest(['client', 'event', 'worker'])
    FROM client_services
    UNION ALL
    SELECT 'contacts', client_service_id,
           unnest(['client_id', 'program_id', 'staff_id', 'service_id']),
           unnest([client_id, program_id, staff_id, service_id]),
           unnest(['client', 'program', 'worker', 'service'])
    FROM contacts
), parents (parent, missing_id) AS (
    SELECT 'client', client_id FROM client_records
    UNION ALL SELECT 'event', service_id FROM service_events
    UNION ALL SELECT 'worker', staff_id FROM staff_records
    UNION ALL SELECT 'program', program_id FROM programs
    UNION ALL SELECT 'service', service_id FROM service_catalog
)
SELECT table_name, row_key, 'foreign_key' AS rule, column_name, missing_id
FROM ids ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL
