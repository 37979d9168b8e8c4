SELECT client_id, row_number()
       OVER (ORDER BY folded_last, folded_first, client_id)::INT AS result_no,
       external_client_key, first_name, last_name,
       trim(last_name || ', ' || first_name, ${white_space})
           || coalesce(' (' || nullif(external_client_key, '') || ')', '') AS label
FROM (${folded_clients})
WHERE is_active
  AND (folded_key LIKE '%el_r%' OR folded_first LIKE '%el_r%' OR folded_last LIKE '%el_r%')
QUALIFY result_no <= 20
ORDER BY result_no
