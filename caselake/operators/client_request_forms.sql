-- The six cleaned fields of create and edit requests; dob_text is the birth date as sent.
SELECT * EXCLUDE (dob), dob AS dob_text,
       TRY_CAST(regexp_extract(dob, '^\d{4}-\d\d-\d\d$') AS DATE) AS dob
FROM (
    SELECT request_id, received_at, request_type, user_id, client_id, may_write, form,
           nullif(trim(form ->> 'external_client_key', space), '') AS external_client_key,
           nullif(trim(form ->> 'first_name', space), '') AS first_name,
           nullif(trim(form ->> 'last_name', space), '') AS last_name,
           nullif(trim(form ->> 'dob', space), '') AS dob,
           nullif(trim(form ->> 'gender', space), '') AS gender,
           nullif(trim(form ->> 'housing_status', space), '') AS housing_status
    FROM (SELECT *, ${white_space} AS space FROM (${request_bodies}))
    WHERE request_type IN ('create_client', 'update_client')
)
