WITH declared AS (
    SELECT unnest(['Case Management', 'Housing Navigation', 'Benefits Assistance',
                   'Crisis Intervention', 'Medication Support', 'Employment Support',
                   'Life Skills', 'Referral']) AS service_type
), judged AS (
    SELECT *, client_service_id AS contact_id,
           CASE WHEN staff_id IS NULL THEN 'missing'
               WHEN service_type IS NULL THEN 'undeclared'
               WHEN duration_minutes NOT BETWEEN 5 AND 480 THEN 'range'
               WHEN client_id NOT IN (SELECT client_id FROM client_records)
                   OR staff_id NOT IN (SELECT staff_id FROM staff_records) THEN 'orphan'
               ELSE 'loaded' END AS status
    FROM (${labelled_contacts}) LEFT JOIN declared ON lower(service_type) = label
)
SELECT contact_id, status,
       place + (SELECT coalesce(max(service_id), 0) FROM service_events) AS event_id,
       place + (SELECT coalesce(max(client_service_id), 0) FROM client_services) AS link_id,
       client_id, staff_id, service_type, service_date, duration_minutes
FROM (SELECT *, row_number() OVER (ORDER BY entered_at, contact_id) AS place
      FROM judged WHERE status = 'loaded')
UNION ALL BY NAME
SELECT contact_id, status FROM judged WHERE status <> 'loaded'
