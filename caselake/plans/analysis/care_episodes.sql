WITH gaps AS (
    SELECT *, service_date - lag(service_date)
           OVER (PARTITION BY client_id ORDER BY service_date) AS gap
    FROM contacts
), placed AS (
    SELECT *, 1 + count(*) FILTER (gap > 90)
           OVER (PARTITION BY client_id ORDER BY service_date) AS n
    FROM gaps
)
SELECT client_id, n::INT AS episode_no, min(service_date) AS start_date,
       max(service_date) AS end_date,
       count(*) AS n_contacts, sum(duration_minutes)::BIGINT AS total_minutes,
       count(DISTINCT program_id) AS n_programs, (max(gap) FILTER (gap > 90))::INT AS days_away
FROM placed
GROUP BY client_id, n
