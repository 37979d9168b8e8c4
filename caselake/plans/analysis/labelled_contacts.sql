-- Contacts with the cleaned, lower-cased label of their service.
SELECT contacts.*, lower(nullif(trim(service_type, ${white_space}), '')) AS label
FROM contacts LEFT JOIN service_catalog USING (service_id)
