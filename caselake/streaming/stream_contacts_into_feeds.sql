SELECT * EXCLUDE (request_times), 0::BIGINT AS batch_contacts,
       len(request_times) AS streamed_contacts
FROM (${months_with_requested_contacts})
ORDER BY month_start DESC
