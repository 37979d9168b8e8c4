SELECT service_id, service_type, trim(service_type, ${white_space}) AS label
FROM (${list_services})
WHERE label <> ''
QUALIFY item_no = min(item_no) OVER (PARTITION BY lower(label))
ORDER BY item_no
