WITH newest AS (SELECT * FROM (${org_monthly_view}) ORDER BY month_start DESC LIMIT 1)
SELECT max(month_start) AS month_start,
       coalesce(max(unique_clients_served), 0) AS unique_clients,
       coalesce(max(total_service_contacts), 0) AS total_contacts,
       coalesce(max(total_hours), 0) AS total_hours,
       (SELECT count(DISTINCT nullif(program_name, '')) FROM (${numbered_program_feed}))
           AS active_programs
FROM newest
