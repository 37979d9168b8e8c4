SELECT outcome_id, outcomes.client_id, assessment_date, min(service_date) AS follow_up_date,
       (follow_up_date - assessment_date)::INT AS days_to_follow_up
FROM outcomes
LEFT JOIN contacts ON contacts.client_id = outcomes.client_id
                  AND service_date BETWEEN assessment_date + 1 AND assessment_date + 14
WHERE outcomes.client_id IS NOT NULL AND assessment_date IS NOT NULL AND outcome_score < 30
GROUP BY outcome_id, outcomes.client_id, assessment_date
