WITH from_files AS (
    SELECT DISTINCT ON (store_id) store_id, store_name, store_format, floor_area, file_id
    FROM scan_stores_csv JOIN csv_file_status USING (file_id)
    WHERE store_id IS NOT NULL
    ORDER BY received_at DESC, file_id DESC, floor_area DESC NULLS LAST,
             store_name DESC NULLS LAST, store_format DESC NULLS LAST
)
SELECT *, if(store_id IN (SELECT store_id FROM stores), 'updated', 'inserted') AS outcome
FROM from_files
UNION ALL
SELECT store_id, store_name, store_format, floor_area, NULL, 'kept'
FROM stores ANTI JOIN from_files USING (store_id)
