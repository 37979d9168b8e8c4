WITH members AS (
    SELECT client_id, min(client_id) OVER same_key AS survivor
    FROM client_records
    WHERE regexp_matches(external_client_key, '[0-9]')
    WINDOW same_key AS (PARTITION BY lower(trim(external_client_key, ${white_space})))
    QUALIFY count(*) OVER same_key > 1
), links AS (
    SELECT survivor, count(*) AS kept, sum(copies - 1)::BIGINT AS dropped
    FROM (SELECT survivor, service_id, staff_id, count(*) AS copies
          FROM client_services JOIN members USING (client_id) GROUP BY ALL)
    GROUP BY survivor
)
SELECT survivor AS client_id, n_records, coalesce(n_outcomes, 0) AS n_outcomes,
       coalesce(n_contacts, 0) AS n_contacts, coalesce(kept, 0) AS n_links,
       coalesce(dropped, 0) AS n_links_dropped
FROM (SELECT survivor, count(*) AS n_records FROM members GROUP BY survivor)
LEFT JOIN (SELECT survivor, count(*) AS n_outcomes FROM outcomes JOIN members USING (client_id)
           GROUP BY survivor) USING (survivor)
LEFT JOIN (SELECT survivor, count(*) AS n_contacts FROM contacts JOIN members USING (client_id)
           GROUP BY survivor) USING (survivor)
LEFT JOIN links USING (survivor)
