SELECT staff_id, full_name
FROM staff_records
WHERE is_active
ORDER BY lower(strip_accents(full_name)) NULLS FIRST, staff_id
