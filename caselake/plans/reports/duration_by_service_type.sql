-- The mean is rounded in integers, because a quotient of decimals would be a double.
SELECT service_type, sign(total) * ((20 * abs(total) + n) // (2 * n)) / 10 AS avg_minutes,
       min_minutes, max_minutes
FROM (
    SELECT service_type, position, sum(duration_minutes) AS total, count(*) AS n,
           min(duration_minutes) AS min_minutes, max(duration_minutes) AS max_minutes
    FROM (${typed_events})
    WHERE duration_minutes IS NOT NULL
    GROUP BY ALL
)
ORDER BY avg_minutes DESC, position NULLS LAST, service_type NULLS FIRST
