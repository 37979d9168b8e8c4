WITH links AS (
    SELECT DISTINCT staff_id, date_trunc('month', service_date)::DATE AS month_start, service_id,
           client_id, coalesce(duration_minutes, 0) AS minutes
    FROM client_services JOIN service_events USING (service_id) JOIN staff_records USING (staff_id)
    WHERE client_id IS NOT NULL AND service_date IS NOT NULL
)
SELECT staff_id, month_start, count(*) FILTER (seat = 1) AS n_events,
       count(*) FILTER (seat = 2) AS n_group_events, count(DISTINCT client_id) AS n_clients,
       (sum(minutes) FILTER (seat = 1))::BIGINT AS event_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY staff_id, service_id) AS seat FROM links)
GROUP BY staff_id, month_start
