-- Hours are rounded in integers, because a quotient of decimals would be a double.
SELECT * EXCLUDE (minutes), sign(minutes) * ((10 * abs(minutes) + 3) // 6) / 100 AS total_hours
FROM (
    SELECT date_trunc('month', service_date)::DATE AS month_start,
           count(DISTINCT client_id) AS unique_clients_served,
           count(*) AS total_service_contacts, sum(duration_minutes) AS minutes
    FROM contacts
    GROUP BY month_start
)
ORDER BY month_start DESC
