SELECT staff_id, full_name, count(DISTINCT client_id) AS active_caseload
FROM staff_records
LEFT JOIN (SELECT staff_id, client_id FROM contacts JOIN client_records USING (client_id)
           WHERE is_active) USING (staff_id)
WHERE is_active
GROUP BY staff_id, full_name
ORDER BY active_caseload DESC, lower(strip_accents(full_name)) NULLS FIRST, staff_id
