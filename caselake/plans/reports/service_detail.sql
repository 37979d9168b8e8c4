SELECT link.client_service_id, link.client_id, client.housing_status, event.service_type,
       event.service_date, event.duration_minutes, worker.role AS staff_role
FROM client_services AS link
JOIN client_records AS client USING (client_id)
JOIN service_events AS event USING (service_id)
JOIN staff_records AS worker USING (staff_id)
ORDER BY service_date NULLS FIRST, client_service_id
