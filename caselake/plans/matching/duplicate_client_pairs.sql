-- levenshtein counts bytes, so the characters of each pair are first renamed to single bytes.
WITH people AS (${identifiable_clients}), pairs AS (
    SELECT a.client_id AS client_id_a, b.client_id AS client_id_b,
           if(a.folded_first = b.folded_first, a.folded_last, a.folded_first) AS name_a,
           if(a.folded_first = b.folded_first, b.folded_last, b.folded_first) AS name_b,
           array_to_string(list_distinct(regexp_extract_all(name_a || name_b, '(?s).')), '')
               AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM people AS a JOIN people AS b ON a.dob = b.dob AND a.client_id < b.client_id
    WHERE a.folded_first = b.folded_first OR a.folded_last = b.folded_last
)
SELECT client_id_a, client_id_b,
       levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes))::INT
           AS distance
FROM pairs
WHERE distance <= 2
