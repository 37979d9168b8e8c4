WITH expired AS (SELECT service_id FROM service_events WHERE service_date < DATE '2023-01-01')
SELECT 'service_events' AS table_name, service_id AS row_key, service_id FROM expired
UNION ALL
SELECT 'client_services', client_service_id, service_id
FROM client_services JOIN expired USING (service_id)
