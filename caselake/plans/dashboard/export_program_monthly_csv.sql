SELECT 1 AS line_no,
       '"program_name","month_start","unique_clients_served","total_contacts","total_minutes"'
           AS line_text
UNION ALL
SELECT (1 + feed_no)::INT,
       printf('"%s","%s","%d","%d","%d"', replace(coalesce(program_name, ''), '"', '""'),
              month_start::VARCHAR, unique_clients_served, total_contacts, total_minutes)
FROM (${numbered_program_feed})
