SELECT f.*, fields AS header,
       CASE WHEN file_name NOT IN ('train.csv', 'features.csv', 'stores.csv') THEN 'ignored'
            WHEN line_text IS NULL THEN 'empty'
            WHEN file_name = 'stores.csv' AND list_contains(fields, 'Store') THEN 'ok'
            WHEN file_name = 'features.csv' AND list_has_all(fields, ['Store', 'Date']) THEN 'ok'
            WHEN list_has_all(fields, ['Store', 'Dept', 'Date'])
                AND list_has_any(fields, ['Weekly_Sales', 'weekly_sales']) THEN 'ok'
            ELSE 'bad_header'
       END AS status
FROM (SELECT DISTINCT file_id, drop_id, file_name, received_at FROM csv_files) f
LEFT JOIN csv_lines l ON f.file_id = l.file_id AND line_no = 1
