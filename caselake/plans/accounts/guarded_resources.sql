-- One row per guarded resource and role that opens it.
SELECT resource, unnest(roles) AS role_name
FROM (VALUES
    ('org_monthly', ['Executive', 'Admin']),
    ('program_monthly', ['ProgramDirector', 'Executive', 'Admin']),
    ('staff_caseload', ['Executive', 'Admin']),
    ('update_client', ['Staff', 'Admin']),
    ('add_contact', ['Staff', 'Admin'])
) AS policy (resource, roles)
