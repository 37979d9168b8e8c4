SELECT service_type, count(*) AS total_services
FROM client_services JOIN (${typed_events}) USING (service_id)
GROUP BY service_type, position
ORDER BY total_services DESC, position NULLS LAST, service_type NULLS FIRST
