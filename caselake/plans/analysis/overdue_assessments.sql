SELECT client_id, last_contact, last_assessed,
       (DATE '2025-12-31' - coalesce(last_assessed, enrollment_date) - 180)::INT AS days_overdue
FROM client_records
JOIN (SELECT client_id, max(service_date) AS last_contact FROM contacts
      WHERE DATE '2025-12-31' - service_date BETWEEN 0 AND 89 GROUP BY client_id) USING (client_id)
LEFT JOIN (SELECT client_id, max(assessment_date) AS last_assessed FROM outcomes
           WHERE assessment_date <= DATE '2025-12-31' AND outcome_score IS NOT NULL
           GROUP BY client_id) USING (client_id)
WHERE is_active AND days_overdue > 0
