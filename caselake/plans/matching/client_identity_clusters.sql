WITH RECURSIVE evidence AS (
    SELECT client_id, [lower(trim(external_client_key, ${white_space}))] AS shared
    FROM client_records
    WHERE regexp_matches(external_client_key, '[0-9]')
    UNION ALL
    SELECT client_id, [dob::VARCHAR, folded_first, folded_last] FROM (${identifiable_clients})
), links AS (
    SELECT a.client_id AS reached, b.client_id AS next
    FROM evidence AS a JOIN evidence AS b USING (shared)
), reach AS (
    SELECT client_id, client_id AS reached FROM client_records
    UNION
    SELECT client_id, next FROM reach JOIN links USING (reached)
)
SELECT client_id, min(reached) AS person_id, count(*) AS n_records FROM reach GROUP BY client_id
