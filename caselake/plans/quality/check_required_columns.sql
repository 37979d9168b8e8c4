WITH findings (table_name, row_key, column_name) AS (
    SELECT 'client_records', client_id, unnest([
        if(age IS NULL, 'age', NULL), if(gender IS NULL, 'gender', NULL),
        if(housing_status IS NULL, 'housing_status', NULL),
        if(enrollment_date IS NULL, 'enrollment_date', NULL)]) FROM client_records
    UNION ALL SELECT 'staff_records', staff_id, unnest([
        if(role IS NULL, 'role', NULL),
        if(hire_date IS NULL, 'hire_date', NULL)]) FROM staff_records
    UNION ALL SELECT 'service_events', service_id, unnest([
        if(service_type IS NULL, 'service_type', NULL),
        if(service_date IS NULL, 'service_date', NULL),
        if(duration_minutes IS NULL, 'duration_minutes', NULL)]) FROM service_events
    UNION ALL SELECT 'client_services', client_service_id, unnest([
        if(client_id IS NULL, 'client_id', NULL), if(service_id IS NULL, 'service_id', NULL),
        if(staff_id IS NULL, 'staff_id', NULL)]) FROM client_services
    UNION ALL SELECT 'outcomes', outcome_id, unnest([
        if(client_id IS NULL, 'client_id', NULL),
        if(assessment_date IS NULL, 'assessment_date', NULL),
        if(outcome_score IS NULL, 'outcome_score', NULL),
        if(length(notes) > 255, 'notes', NULL)]) FROM outcomes
)
SELECT table_name, row_key, if(column_name = 'notes', 'too_long', 'required') AS rule, column_name
FROM findings
WHERE column_name IS NOT NULL
