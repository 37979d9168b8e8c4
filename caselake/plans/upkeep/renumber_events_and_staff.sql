WITH workers AS (
    SELECT staff_id, row_number() OVER (ORDER BY hire_date NULLS FIRST, staff_id) AS worker_no
    FROM staff_records
), sessions AS (
    SELECT service_id, row_number() OVER (ORDER BY service_date NULLS FIRST, service_id) AS event_no
    FROM service_events
)
SELECT 'client_services' AS table_name, client_service_id, client_id, event_no AS service_id,
       worker_no AS staff_id
FROM client_services LEFT JOIN sessions USING (service_id) LEFT JOIN workers USING (staff_id)
UNION ALL
SELECT 'contacts', client_service_id, client_id, service_id, worker_no
FROM contacts LEFT JOIN workers USING (staff_id)
