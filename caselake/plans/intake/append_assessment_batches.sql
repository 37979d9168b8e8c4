WITH lines AS (
    SELECT *, is_record AND NOT coalesce(
        headed AND len(f) = 4
        AND TRY_CAST(regexp_extract(f[1], '^\d+$') AS BIGINT)
            IN (SELECT client_id FROM client_records)
        AND TRY_CAST(regexp_extract(f[2], '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
        AND TRY_CAST(regexp_extract(f[3], '^\d+$') AS INT) <= 100
        AND length(coalesce(f[4], '')) <= 255, false) AS is_bad
    FROM (${uploaded_fields})
    WHERE layout = 'outcome'
)
SELECT file_id,
       CASE WHEN NOT bool_or(headed) THEN 'bad_header' WHEN bool_or(is_bad) THEN 'rejected'
            ELSE 'appended' END AS status,
       count(*) FILTER (is_record) AS n_records,
       count(*) FILTER (is_bad) AS n_bad,
       min(line_no) FILTER (is_bad) AS first_bad_line
FROM lines
GROUP BY file_id
