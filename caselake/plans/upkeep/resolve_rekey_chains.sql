WITH RECURSIVE pointers AS (
    SELECT client_id, arg_max(new_client_id, (received_at, request_id)) AS target
    FROM app_requests
    WHERE request_type = 'rekey_client' AND client_id <> new_client_id
    GROUP BY client_id
), resolved AS (
    SELECT client_id, target AS final_client_id, 1::BIGINT AS n_hops
    FROM pointers
    WHERE target NOT IN (SELECT client_id FROM pointers)
    UNION ALL
    SELECT pointers.client_id, final_client_id, n_hops + 1
    FROM pointers JOIN resolved ON pointers.target = resolved.client_id
)
SELECT client_id, final_client_id, n_hops, final_client_id IS NULL AS in_loop
FROM pointers LEFT JOIN resolved USING (client_id)
