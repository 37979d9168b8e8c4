-- The program feed, with each row's place in it.
SELECT *, row_number() OVER (
           ORDER BY month_start DESC, lower(strip_accents(program_name)) NULLS FIRST, program_id
       ) AS feed_no
FROM (${program_monthly_view})
QUALIFY feed_no <= 500
