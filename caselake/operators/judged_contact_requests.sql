-- Each contact request, with its typed values and status.
WITH sent AS (
    SELECT request_id, received_at,
           CASE WHEN NOT may_write THEN 'forbidden'
               WHEN form IS NULL THEN 'malformed' END AS refusal,
           list_transform(
               form ->> ['client_id', 'program_id', 'service_id', 'service_date',
                         'duration_minutes', 'service_mode', 'staff_id'],
               lambda field: nullif(trim(field, space), '')) AS f,
           nullif(trim(form ->> 'notes_ref', space), '') AS notes_ref
    FROM (SELECT *, ${white_space} AS space FROM (${request_bodies}))
    WHERE request_type = 'add_contact'
)
${judged_contact_forms}
