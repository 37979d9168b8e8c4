WITH entries AS (
    SELECT *, (row_number() OVER (PARTITION BY client_id ORDER BY day NULLS FIRST, is_contact, id)
               + 199) // 200 AS page
    FROM (
        SELECT client_id, assessment_date AS day, false AS is_contact, outcome_id AS id
        FROM outcomes
        UNION ALL SELECT client_id, service_date, true, client_service_id FROM contacts
    )
)
SELECT client_id, coalesce(page, 1)::INT AS page_no,
       (count(*) FILTER (is_contact))::INT AS n_contacts,
       (count(*) FILTER (NOT is_contact))::INT AS n_assessments,
       min(day) AS first_date, max(day) AS last_date
FROM client_records LEFT JOIN entries USING (client_id)
GROUP BY client_id, page
