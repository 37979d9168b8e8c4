SELECT table_name, folder, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'client_records', 'all', client_id FROM client_records
    UNION ALL SELECT 'staff_records', 'all', staff_id FROM staff_records
    UNION ALL SELECT 'client_services', 'all', client_service_id FROM client_services
    UNION ALL SELECT 'outcomes', 'all', outcome_id FROM outcomes
    UNION ALL SELECT 'service_events', coalesce(strftime(service_date, '%Y-%m'), 'undated'),
                     service_id
              FROM service_events
) AS written (table_name, folder, id)
GROUP BY ALL
