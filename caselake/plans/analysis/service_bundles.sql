WITH RECURSIVE items AS (
    SELECT DISTINCT client_id, date_trunc('month', service_date) AS month, label
    FROM (${labelled_contacts})
    WHERE label IS NOT NULL
), subsets AS (
    SELECT client_id, month, label AS bundle, label AS last_label, 1 AS n_services FROM items
    UNION ALL
    SELECT client_id, month, bundle || ' + ' || label, label, n_services + 1
    FROM subsets JOIN items USING (client_id, month)
    WHERE label > last_label AND n_services < 4
), baskets AS (SELECT count(DISTINCT (client_id, month)) AS total FROM items)
SELECT bundle, n_services, count(*) AS n_baskets, count(*) / (FROM baskets) AS support
FROM subsets
WHERE n_services > 1
GROUP BY bundle, n_services
HAVING 200 * count(*) >= (FROM baskets)
