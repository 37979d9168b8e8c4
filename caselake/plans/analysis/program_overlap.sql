WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY program_id) AS clients
    FROM (SELECT DISTINCT client_id, program_id FROM contacts JOIN programs USING (program_id))
)
SELECT a.program_id AS program_id_a, b.program_id AS program_id_b, a.clients AS clients_a,
       b.clients AS clients_b, count(*) AS shared_clients,
       count(*) / (a.clients + b.clients - count(*)) AS overlap
FROM used AS a JOIN used AS b ON a.client_id = b.client_id AND a.program_id < b.program_id
GROUP BY a.program_id, b.program_id, a.clients, b.clients
