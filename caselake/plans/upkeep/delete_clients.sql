WITH asked AS (
    SELECT DISTINCT client_id, client_id IN (SELECT client_id FROM client_records) AS is_known,
           (SELECT count(*) FROM client_services WHERE client_id = request.client_id) AS links,
           (SELECT count(*) FROM outcomes WHERE client_id = request.client_id) AS assessments
    FROM app_requests AS request
    WHERE request_type = 'delete_client' AND client_id IS NOT NULL
)
SELECT client_id,
       CASE WHEN NOT is_known THEN 'unknown'
           WHEN links > 0 THEN 'blocked' ELSE 'deleted' END AS status,
       if(status = 'blocked', links, 0) AS n_links,
       if(status = 'deleted', assessments, 0) AS n_outcomes_removed
FROM asked
