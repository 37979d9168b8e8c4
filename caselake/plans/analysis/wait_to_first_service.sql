WITH waits AS (
    SELECT date_trunc('quarter', enrollment_date)::DATE AS quarter_start,
           (SELECT min(service_date)
               FROM client_services AS link JOIN service_events USING (service_id)
            WHERE link.client_id = client.client_id AND service_date >= enrollment_date)
               - enrollment_date AS wait
    FROM client_records AS client
    WHERE enrollment_date IS NOT NULL
)
SELECT quarter_start, count(*) AS n_enrolled, count(wait) AS n_served,
       list(wait ORDER BY wait NULLS LAST)[(50 * n_served + 99) // 100]::INT AS median_days,
       list(wait ORDER BY wait NULLS LAST)[(90 * n_served + 99) // 100]::INT AS p90_days
FROM waits
GROUP BY quarter_start
