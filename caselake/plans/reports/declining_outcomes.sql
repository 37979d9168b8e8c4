SELECT client_id, housing_status, previous_score, outcome_score AS latest_score, change_score
FROM (${scored_assessments}) JOIN client_records USING (client_id)
WHERE is_latest AND change_score < 0
ORDER BY change_score, client_id
