WITH workers AS (
    SELECT staff_id,
           ['Case Manager', 'Peer Specialist', 'Clinician', 'Housing Specialist', 'Supervisor',
            'Admin'] AS declared,
           list_position([lower(name) FOR name IN declared], lower(role)) AS position,
           coalesce(declared[position], role) AS role
    FROM staff_records
)
SELECT role, count(*) AS services_delivered
FROM client_services JOIN workers USING (staff_id)
GROUP BY role, position
ORDER BY services_delivered DESC, position NULLS LAST, role NULLS FIRST
