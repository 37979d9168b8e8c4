SELECT service_id, service_type,
       row_number() OVER (ORDER BY lower(strip_accents(service_type)) NULLS FIRST, service_id)::INT
           AS item_no
FROM service_catalog
ORDER BY item_no
