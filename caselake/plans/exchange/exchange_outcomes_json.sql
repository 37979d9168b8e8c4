SELECT outcome_id, client_id, assessment_date, outcome_score, notes FROM outcomes
