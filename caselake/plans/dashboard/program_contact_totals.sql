SELECT coalesce(nullif(program_name, ''), 'Unknown') AS program_name,
       sum(total_contacts)::BIGINT AS total_contacts
FROM (${numbered_program_feed})
GROUP BY 1
ORDER BY 1
