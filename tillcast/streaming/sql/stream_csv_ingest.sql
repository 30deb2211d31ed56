SELECT s.file_id, drop_id, s.file_name, status, count(line_text) - count(reason) AS accepted_rows,
       count(reason) AS rejected_rows
FROM csv_file_status s LEFT JOIN csv_fields f ON s.file_id = f.file_id
GROUP BY ALL
