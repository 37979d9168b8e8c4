-- The monthly figures over stored contacts and valid requests, with the times of those requests.
SELECT * EXCLUDE (minutes), sign(minutes) * ((10 * abs(minutes) + 3) // 6) / 100 AS total_hours
FROM (
    SELECT date_trunc('month', service_date)::DATE AS month_start,
           count(DISTINCT client_id) AS unique_clients_served,
           count(*) AS total_service_contacts, sum(duration_minutes) AS minutes,
           coalesce(list(received_at) FILTER (received_at IS NOT NULL), []) AS request_times
    FROM (
        SELECT client_id, service_date, duration_minutes, received_at
        FROM (${judged_contact_requests})
        WHERE status = 'accepted'
        UNION ALL SELECT client_id, service_date, duration_minutes, NULL FROM contacts
    )
    GROUP BY month_start
)
