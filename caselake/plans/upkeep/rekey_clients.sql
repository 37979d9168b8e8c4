WITH applied AS (
    SELECT *
    FROM (SELECT DISTINCT client_id, new_client_id FROM app_requests
          WHERE request_type = 'rekey_client' AND client_id IS NOT NULL
              AND new_client_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY client_id) = 1
        AND count(*) OVER (PARTITION BY new_client_id) = 1
        AND client_id IN (SELECT client_id FROM client_records)
        AND new_client_id NOT IN (SELECT client_id FROM client_records)
)
SELECT table_name, row_key, client_id AS old_client_id, new_client_id
FROM (
    SELECT 'client_records' AS table_name, client_id AS row_key, client_id FROM client_records
    UNION ALL SELECT 'client_services', client_service_id, client_id FROM client_services
    UNION ALL SELECT 'outcomes', outcome_id, client_id FROM outcomes
    UNION ALL SELECT 'contacts', client_service_id, client_id FROM contacts
) JOIN applied USING (client_id)
