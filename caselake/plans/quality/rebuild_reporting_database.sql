WITH faults AS (
    SELECT table_name, row_key, ['missing', 'undeclared', 'range'][min(rank)] AS status
    FROM (
        SELECT table_name, row_key, if(rule = 'required', 1, 3) AS rank
        FROM (${check_required_columns})
        UNION ALL SELECT table_name, row_key, 2 FROM (${check_declared_values})
        UNION ALL SELECT table_name, row_key, 3 FROM (${check_ranges})
    )
    GROUP BY table_name, row_key
), parents AS (
    SELECT table_name, row_key, coalesce(status, 'loaded') AS status
    FROM (
        SELECT 'client_records' AS table_name, client_id AS row_key FROM client_records
        UNION ALL SELECT 'staff_records', staff_id FROM staff_records
        UNION ALL SELECT 'service_events', service_id FROM service_events
    ) LEFT JOIN faults USING (table_name, row_key)
), loaded AS (
    SELECT table_name || ':' || row_key AS name FROM parents WHERE status = 'loaded'
), children AS (
    SELECT 'outcomes' AS table_name, outcome_id AS row_key,
           if('client_records:' || client_id IN (FROM loaded), 'loaded', 'orphan') AS linkage
    FROM outcomes
    UNION ALL
    SELECT 'client_services', client_service_id, CASE
        WHEN NOT ('client_records:' || client_id IN (FROM loaded)
                  AND 'service_events:' || service_id IN (FROM loaded)
                  AND 'staff_records:' || staff_id IN (FROM loaded)) THEN 'orphan'
        WHEN client_service_id > min(client_service_id)
            OVER (PARTITION BY client_id, service_id, staff_id) THEN 'duplicate'
        ELSE 'loaded' END
    FROM client_services
)
SELECT table_name, status, count(*) AS n_rows
FROM (
    SELECT table_name, status FROM parents
    UNION ALL
    SELECT table_name, coalesce(status, linkage)
    FROM children LEFT JOIN faults USING (table_name, row_key)
)
GROUP BY ALL
