SELECT outcome_id, step.client_id, (assessment_date - previous_date)::INT AS days_between,
       change_score, count(client_service_id) AS n_contacts,
       coalesce(sum(duration_minutes), 0)::BIGINT AS total_minutes
FROM (SELECT * FROM (${scored_assessments}) WHERE previous_date IS NOT NULL) AS step
LEFT JOIN contacts ON contacts.client_id = step.client_id
                  AND service_date > previous_date AND service_date <= assessment_date
GROUP BY outcome_id, step.client_id, days_between, change_score
