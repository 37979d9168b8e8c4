SELECT program_id, service_year,
       row_number() OVER (PARTITION BY program_id, service_year
                          ORDER BY total_minutes DESC, client_id)::INT AS place,
       client_id, total_minutes, n_contacts
FROM (
    SELECT program_id, year(service_date)::INT AS service_year, client_id,
           sum(duration_minutes)::BIGINT AS total_minutes, count(*) AS n_contacts
    FROM contacts JOIN programs USING (program_id) JOIN client_records USING (client_id)
    GROUP BY ALL
)
QUALIFY place <= 10
