WITH last_contacts AS (
    SELECT client_id, staff_id, service_date AS last_seen
    FROM contacts JOIN staff_records USING (staff_id)
    WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY client_id
                               ORDER BY service_date DESC, client_service_id DESC) = 1
)
SELECT client_id, change_score, staff_id, last_seen,
       if(staff_id IS NULL, NULL,
          row_number() OVER (PARTITION BY staff_id ORDER BY change_score,
              client_id))::INT AS call_no
FROM (${scored_assessments})
JOIN client_records USING (client_id)
LEFT JOIN last_contacts USING (client_id)
WHERE is_active AND is_latest AND change_score < 0
