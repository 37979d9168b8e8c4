WITH housed AS (
    SELECT client_id, ['Unhoused', 'Shelter', 'Transitional', 'Permanent', 'Other'] AS declared,
           list_position([lower(name) FOR name IN declared], lower(housing_status)) AS position,
           coalesce(declared[position], housing_status) AS housing_status
    FROM client_records
), totals AS (
    SELECT housing_status, sum(outcome_score) AS total, count(*) AS n
    FROM outcomes JOIN housed USING (client_id)
    WHERE outcome_score IS NOT NULL
    GROUP BY ALL
)
SELECT housing_status, sign(total) * ((20 * abs(total) + n) // (2 * n)) / 10 AS avg_outcome_score,
       n AS n_assessments
FROM totals
ORDER BY avg_outcome_score DESC, housing_status NULLS FIRST
