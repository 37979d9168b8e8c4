SELECT client_service_id, program_id, date_trunc('month', service_date)::DATE AS month_start,
       row_number() OVER (stratum ORDER BY sha256('audit:' || client_service_id))::INT AS draw_no,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 25) AS weight
FROM contacts
WINDOW stratum AS (PARTITION BY program_id, date_trunc('month', service_date))
QUALIFY draw_no <= 25
