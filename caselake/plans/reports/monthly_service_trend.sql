SELECT strftime(service_date, '%Y-%m') AS year_month, count(*) AS total_services
FROM client_services JOIN service_events USING (service_id)
GROUP BY ALL
ORDER BY year_month NULLS FIRST
