SELECT report, n_rows, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'service_detail', count(*), sum(duration_minutes) FROM (${service_detail})
    UNION ALL SELECT 'services_per_client', count(*), sum(total_services)
              FROM (${services_per_client})
    UNION ALL SELECT 'services_by_type', count(*), sum(total_services) FROM (${services_by_type})
    UNION ALL SELECT 'services_by_staff_role', count(*), sum(services_delivered)
              FROM (${services_by_staff_role})
    UNION ALL SELECT 'monthly_service_trend', count(*), sum(total_services)
              FROM (${monthly_service_trend})
    UNION ALL SELECT 'duration_by_service_type', count(*), sum(max_minutes)
              FROM (${duration_by_service_type})
    UNION ALL SELECT 'outcome_by_housing_status', count(*), sum(n_assessments)
              FROM (${outcome_by_housing_status})
    UNION ALL SELECT 'latest_outcome', count(*), sum(latest_outcome_score) FROM (${latest_outcome})
    UNION ALL SELECT 'declining_outcomes', count(*), sum(change_score) FROM (${declining_outcomes})
    UNION ALL SELECT 'client_summary', count(*), sum(total_services) FROM (${client_summary})
) AS totals (report, n_rows, total)
