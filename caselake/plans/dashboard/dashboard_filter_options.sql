SELECT 'month' AS dimension, month_start::VARCHAR AS option_value,
       row_number() OVER (ORDER BY month_start DESC)::INT AS option_no
FROM (${org_monthly_feed})
UNION ALL
SELECT 'program', program_name, row_number() OVER (ORDER BY program_name)::INT
FROM (SELECT DISTINCT program_name FROM (${numbered_program_feed}) WHERE program_name <> '')
