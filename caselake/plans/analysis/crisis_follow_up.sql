WITH visits AS (
    SELECT DISTINCT client_id, service_id, service_date,
           lower(service_type) = 'crisis intervention' AS is_crisis
    FROM client_services JOIN service_events USING (service_id)
    WHERE client_id IS NOT NULL AND service_date IS NOT NULL AND service_type IS NOT NULL
), crises AS (
    SELECT date_trunc('month', service_date)::DATE AS month_start,
           EXISTS (FROM visits AS later
                   WHERE later.client_id = crisis.client_id AND NOT later.is_crisis
                     AND later.service_date - crisis.service_date BETWEEN 1 AND 7) AS followed_up,
           EXISTS (FROM visits AS later
                   WHERE later.client_id = crisis.client_id AND later.is_crisis
                     AND later.service_date - crisis.service_date BETWEEN 1 AND 30) AS repeated
    FROM visits AS crisis
    WHERE is_crisis
)
SELECT month_start, count(*) AS n_crises, count(*) FILTER (followed_up) AS n_followed_up,
       count(*) FILTER (repeated) AS n_repeated, n_followed_up / n_crises AS follow_up_rate
FROM crises
GROUP BY month_start
