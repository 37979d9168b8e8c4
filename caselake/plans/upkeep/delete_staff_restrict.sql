SELECT staff_id, if(count(client_service_id) = 0, 'deleted', 'blocked') AS status,
       count(client_service_id) AS n_links
FROM staff_records LEFT JOIN client_services USING (staff_id)
WHERE NOT is_active
GROUP BY staff_id
