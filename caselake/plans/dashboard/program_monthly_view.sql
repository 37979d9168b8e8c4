SELECT program_id, program_name, date_trunc('month', service_date)::DATE AS month_start,
       count(DISTINCT client_id) AS unique_clients_served, count(*) AS total_contacts,
       sum(duration_minutes)::BIGINT AS total_minutes
FROM contacts JOIN programs USING (program_id)
GROUP BY program_id, program_name, month_start
ORDER BY month_start DESC, lower(strip_accents(program_name)) NULLS FIRST, program_id
