SELECT client_id, housing_status,
       (SELECT count(*) FROM client_services AS link
        WHERE link.client_id = client.client_id) AS total_services
FROM client_records AS client
ORDER BY total_services DESC, client_id
