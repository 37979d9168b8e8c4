SELECT * FROM (${org_monthly_view}) ORDER BY month_start DESC LIMIT 24
