WITH scores AS (${scored_assessments}), changes AS (
    SELECT program_id, client_id,
           (SELECT arg_max(outcome_score::BIGINT, (assessment_date, outcome_id)) FROM scores
            WHERE scores.client_id = entry.client_id AND assessment_date > entered)
           - (SELECT arg_max(outcome_score, (assessment_date, outcome_id)) FROM scores
              WHERE scores.client_id = entry.client_id AND assessment_date <= entered) AS change
    FROM (SELECT program_id, client_id, min(service_date) AS entered
    FROM contacts GROUP BY ALL) AS entry
)
SELECT program_id, count(client_id) AS n_clients, count(change) AS n_measured,
       count(*) FILTER (change > 0) AS n_improved, count(*) FILTER (change < 0) AS n_declined,
       avg(change) AS avg_change
FROM programs LEFT JOIN changes USING (program_id)
GROUP BY program_id
