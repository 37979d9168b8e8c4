-- Reads "sent", whose list f holds client, program, service, date, minutes, mode and worker.
SELECT *, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN NOT coalesce(client_id > 0 AND program_id > 0 AND service_id > 0
                          AND duration_minutes > 0 AND service_date IS NOT NULL
                          AND (f[7] IS NULL OR regexp_full_match(f[7], '0+') OR staff_id > 0),
                          false) THEN 'invalid'
        WHEN client_id NOT IN (SELECT client_id FROM client_records)
          OR program_id NOT IN (SELECT program_id FROM programs)
          OR service_id NOT IN (SELECT service_id FROM service_catalog)
          OR (staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff_records))
            THEN 'unknown_id'
        ELSE 'accepted' END AS status
FROM (
    SELECT *,
           TRY_CAST(regexp_extract(f[1], '^\d+$') AS BIGINT) AS client_id,
           TRY_CAST(regexp_extract(f[2], '^\d+$') AS BIGINT) AS program_id,
           TRY_CAST(regexp_extract(f[3], '^\d+$') AS BIGINT) AS service_id,
           TRY_CAST(regexp_extract(f[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS service_date,
           TRY_CAST(regexp_extract(f[5], '^\d+$') AS INT) AS duration_minutes,
           nullif(TRY_CAST(regexp_extract(f[7], '^\d+$') AS BIGINT), 0) AS staff_id
    FROM sent
)
