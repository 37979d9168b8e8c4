-- Each complete assessment, with the one before it and whether it is the latest.
SELECT outcome_id, client_id, assessment_date, outcome_score,
       lag(outcome_score) OVER series AS previous_score,
       lag(assessment_date) OVER series AS previous_date,
       outcome_score::BIGINT - lag(outcome_score) OVER series AS change_score,
       lead(outcome_id) OVER series IS NULL AS is_latest
FROM outcomes
WHERE client_id IS NOT NULL AND assessment_date IS NOT NULL AND outcome_score IS NOT NULL
WINDOW series AS (PARTITION BY client_id ORDER BY assessment_date, outcome_id)
