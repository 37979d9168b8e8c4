-- Events with their type as declared, and its position on the list.
SELECT * REPLACE (coalesce(declared[position], service_type) AS service_type)
FROM (
    SELECT *, ['Case Management', 'Housing Navigation', 'Benefits Assistance',
           'Crisis Intervention',
               'Medication Support', 'Employment Support', 'Life Skills', 'Referral'] AS declared,
           list_position([lower(name) FOR name IN declared], lower(service_type)) AS position
    FROM service_events
)
