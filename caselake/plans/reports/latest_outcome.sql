SELECT client_id, housing_status, assessment_date AS latest_assessment_date,
       outcome_score AS latest_outcome_score
FROM (${scored_assessments}) JOIN client_records USING (client_id)
WHERE is_latest
ORDER BY outcome_score DESC, client_id
