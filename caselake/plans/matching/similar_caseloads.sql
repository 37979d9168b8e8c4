WITH caseloads AS (
    SELECT *, count(*) OVER (PARTITION BY staff_id) AS size
    FROM (SELECT DISTINCT staff_id, client_id FROM contacts JOIN staff_records USING (staff_id))
    QUALIFY size >= 5
)
SELECT a.staff_id AS staff_id_a, b.staff_id AS staff_id_b, count(*) AS shared_clients,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM caseloads AS a JOIN caseloads AS b ON a.client_id = b.client_id AND a.staff_id < b.staff_id
GROUP BY a.staff_id, b.staff_id, a.size, b.size
HAVING similarity >= 0.5
