SELECT program_id, date_trunc('month', service_date)::DATE AS month_start,
       count(DISTINCT client_id) AS unique_clients_served, count(*) AS total_contacts,
       sum(duration_minutes)::BIGINT AS total_minutes,
       CASE count(*) FILTER (entered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00')
           WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM contacts JOIN programs USING (program_id)
GROUP BY program_id, month_start
