SELECT table_name, row_key, 'range' AS rule, column_name, bad_value
FROM (
    SELECT 'client_records', client_id, 'age', age, 18, 90 FROM client_records
    UNION ALL SELECT 'service_events', service_id, 'duration_minutes', duration_minutes, 5, 480
              FROM service_events
    UNION ALL SELECT 'outcomes', outcome_id, 'outcome_score', outcome_score, 0, 100 FROM outcomes
) AS checked (table_name, row_key, column_name, bad_value, low, high)
WHERE bad_value < low OR bad_value > high
