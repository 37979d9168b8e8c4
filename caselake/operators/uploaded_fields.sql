-- Each uploaded line, with its cleaned fields in the list f; f is empty if quotes are unbalanced.
SELECT file_id, line_no, layout, line_no > 1 AND line_text <> '' AS is_record,
       bool_or(line_no = 1 AND regexp_replace(line_text, '^\x{FEFF}', '') = CASE layout
           WHEN 'client' THEN 'external_client_key,first_name,last_name,dob,gender,housing_status'
           WHEN 'contact' THEN
               'client_id,program_id,service_id,service_date,duration_minutes,service_mode,staff_id'
           ELSE 'client_id,assessment_date,outcome_score,notes' END
       ) OVER (PARTITION BY file_id, layout) AS headed,
       CASE WHEN array_to_string(raw, ',') = line_text THEN list_transform(raw, lambda field:
           nullif(trim(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), space), '')
       ) ELSE [] END AS f
FROM (
    SELECT *, ${white_space} AS space,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM upload_lines
)
