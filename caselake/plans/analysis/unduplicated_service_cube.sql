SELECT ['yps', 'yp', 'ys', 'y', 'ps', 'p', 's', 'total']
           [grouping(service_year, program_id, service_label) + 1] AS level,
       service_year, program_id, service_label, count(DISTINCT client_id) AS unique_clients,
       count(*) AS total_contacts, sum(duration_minutes)::BIGINT AS total_minutes
FROM (SELECT *, year(service_date)::INT AS service_year, coalesce(label, 'unknown') AS service_label
      FROM (${labelled_contacts}))
GROUP BY CUBE (service_year, program_id, service_label)
HAVING count(*) > 0
