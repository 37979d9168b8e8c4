WITH items (list_name, item_id, name, label) AS (
    SELECT 'program', program_id, program_name,
           coalesce(nullif(program_name, ''), 'Program ' || program_id)
    FROM programs WHERE is_active
    UNION ALL
    SELECT 'staff', staff_id, full_name, coalesce(nullif(full_name, ''), 'Staff ' || staff_id)
    FROM staff_records WHERE is_active
    UNION ALL
    SELECT 'service', * FROM (${distinct_service_types})
)
SELECT list_name, item_id,
       row_number() OVER (PARTITION BY list_name
                          ORDER BY lower(strip_accents(name)) NULLS FIRST, item_id) AS item_no,
       label
FROM items
