SELECT setting, row_number() OVER (PARTITION BY setting ORDER BY feed_no)::INT AS row_no,
       program_name, month_start, unique_clients_served, total_contacts, total_minutes
FROM (SELECT *, unnest(['none', 'month', 'program', 'both']) AS setting
      FROM (${numbered_program_feed}))
WHERE (setting IN ('none', 'program') OR month_start = DATE '2025-11-01')
  AND (setting IN ('none', 'month') OR program_name = 'Harrowmere Clinic')
QUALIFY row_no <= 60
