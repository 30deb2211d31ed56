SELECT file_id, file_name, line_text, reason
FROM csv_fields
WHERE reason IS NOT NULL
