${org_monthly_view}
