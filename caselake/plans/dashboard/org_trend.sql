SELECT month_start, row_number() OVER (ORDER BY month_start)::INT AS point_no,
       total_service_contacts AS contacts, total_hours AS hours
FROM (${org_monthly_feed})
ORDER BY month_start
