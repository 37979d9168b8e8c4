SELECT 1 AS line_no,
       '"month_start","unique_clients_served","total_service_contacts","total_hours"' AS line_text
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY month_start DESC))::INT,
       printf('"%s","%d","%d","%.2f"', month_start::VARCHAR, unique_clients_served,
              total_service_contacts, total_hours)
FROM (${org_monthly_feed})
