SELECT staff_id, full_name, count(DISTINCT client_id) AS active_caseload,
       max(service_date) AS last_service_date
FROM contacts JOIN staff_records AS worker USING (staff_id)
JOIN client_records AS client USING (client_id)
WHERE worker.is_active AND client.is_active
GROUP BY staff_id, full_name
