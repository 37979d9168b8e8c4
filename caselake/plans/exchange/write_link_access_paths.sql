SELECT access_path, lookup_id, count(*) AS n_links, count(DISTINCT client_id) AS n_clients,
       min(client_service_id) AS first_link_id, max(client_service_id) AS last_link_id
FROM (
    SELECT *, 'worker' AS access_path, staff_id AS lookup_id FROM client_services
    UNION ALL SELECT *, 'event', service_id FROM client_services
)
GROUP BY access_path, lookup_id
