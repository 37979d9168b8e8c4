WITH cohorts AS (
    SELECT client_id, date_trunc('month', enrollment_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM client_records
)
SELECT cohort_month, date_diff('month', cohort_month, service_date)::INT AS months_since,
       cohort_size,
       count(DISTINCT client_id) AS clients_served, clients_served / cohort_size AS retention
FROM cohorts JOIN contacts USING (client_id)
WHERE service_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
