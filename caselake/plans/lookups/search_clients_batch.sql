WITH terms AS (
    SELECT DISTINCT trim(form ->> 'q', ${white_space}) AS term,
           '%' || lower(strip_accents(term)) || '%' AS pattern
    FROM (${request_bodies})
    WHERE request_type = 'search_clients' AND length(term) >= 2
)
SELECT term,
       row_number() OVER (PARTITION BY term ORDER BY folded_last, folded_first, client_id)::INT
           AS result_no,
       client_id
FROM terms
JOIN (${folded_clients})
  ON folded_key LIKE pattern ESCAPE '\' OR folded_first LIKE pattern ESCAPE '\'
  OR folded_last LIKE pattern ESCAPE '\'
WHERE is_active
QUALIFY result_no <= 20
