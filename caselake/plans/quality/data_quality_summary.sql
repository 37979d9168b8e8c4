SELECT table_name, rule, column_name, count(*) AS n_findings, min(row_key) AS first_row_key
FROM (
    (${check_required_columns})
    UNION ALL BY NAME (${check_declared_values})
    UNION ALL BY NAME (${check_ranges})
    UNION ALL BY NAME (${check_unique_keys})
    UNION ALL BY NAME (${check_foreign_keys})
)
GROUP BY ALL
