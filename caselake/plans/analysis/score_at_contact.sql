WITH daily AS (
    SELECT * FROM (${scored_assessments})
    QUALIFY outcome_id = max(outcome_id) OVER (PARTITION BY client_id, assessment_date)
)
SELECT client_service_id, contacts.client_id, outcome_id, outcome_score,
       (service_date - assessment_date)::INT AS score_age_days
FROM contacts
ASOF LEFT JOIN daily ON contacts.client_id = daily.client_id AND service_date >= assessment_date
