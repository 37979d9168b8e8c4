WITH marked AS (
    SELECT client_service_id, entered_at,
           (client_id, program_id, service_id, service_date, duration_minutes, staff_id) AS content,
           coalesce(entered_at - lag(entered_at) OVER alike > INTERVAL 60 SECOND, true)
               AS starts_run
    FROM contacts
    WINDOW alike AS (PARTITION BY content ORDER BY entered_at, client_service_id)
), runs AS (
    SELECT *, count(*) FILTER (starts_run)
        OVER (PARTITION BY content ORDER BY entered_at, client_service_id) AS run_no
    FROM marked
)
SELECT client_service_id, first_value(client_service_id) OVER run AS original_id,
       (row_number() OVER run - 1)::INT AS repeat_no
FROM runs
WINDOW run AS (PARTITION BY content, run_no ORDER BY entered_at, client_service_id)
QUALIFY repeat_no > 0
