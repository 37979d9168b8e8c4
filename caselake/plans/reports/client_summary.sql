SELECT counted.*, outcome_score AS latest_outcome_score
FROM (${services_per_client}) AS counted
LEFT JOIN (SELECT * FROM (${scored_assessments}) WHERE is_latest) USING (client_id)
ORDER BY total_services DESC, outcome_score DESC NULLS LAST, client_id
