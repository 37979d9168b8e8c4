SELECT program_id, program_name
FROM programs
WHERE is_active
ORDER BY lower(strip_accents(program_name)) NULLS FIRST, program_id
