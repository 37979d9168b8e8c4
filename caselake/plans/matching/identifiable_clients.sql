-- The clients whose folded names and birth date are real enough to match on.
SELECT client_id, dob, folded_first, folded_last
FROM (${folded_clients})
WHERE folded_first <> '' AND folded_last <> '' AND dob <> DATE '1900-01-01'
