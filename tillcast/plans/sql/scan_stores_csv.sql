SELECT file_id, try_cast(store AS BIGINT) AS store_id, store_name, store_format,
       try_cast(area AS BIGINT) AS floor_area
FROM csv_fields
WHERE file_name = 'stores.csv' AND reason IS NULL
