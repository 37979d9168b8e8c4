SELECT file_id, min(file_id) OVER (PARTITION BY layout, content) AS original_file_id, layout,
       n_records
FROM (
    SELECT file_id, layout, list((line_no, line_text) ORDER BY line_no) AS content,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS n_records
    FROM upload_lines
    GROUP BY file_id, layout
)
WHERE n_records > 0
QUALIFY file_id > original_file_id
