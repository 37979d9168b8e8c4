WITH served AS (
    SELECT DISTINCT client_id, date_trunc('month', service_date) AS month,
           date_trunc('month', min(service_date) OVER (PARTITION BY client_id)) AS first_month
    FROM contacts
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM served
)
SELECT month_start, count(*) FILTER (month = month_start) AS clients_served,
       count(*) FILTER (first_month = month_start) AS new_clients,
       count(DISTINCT client_id) AS clients_12_months
FROM calendar LEFT JOIN served ON month BETWEEN month_start - INTERVAL 11 MONTH AND month_start
GROUP BY month_start
ORDER BY month_start
