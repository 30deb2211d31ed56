WITH from_files AS (
    SELECT DISTINCT ON (store_id, dept_id, week_date) *
    FROM scan_sales_csv JOIN csv_file_status USING (file_id)
    ORDER BY received_at DESC, file_id DESC, weekly_sales DESC NULLS LAST, is_holiday DESC
), from_table AS (
    SELECT DISTINCT ON (store_id, dept_id, week_date) *
    FROM clean_sales
    ORDER BY received_at DESC, sale_id DESC
)
SELECT store_id, dept_id, week_date,
       if(file_id IS NULL, t.weekly_sales, f.weekly_sales) AS weekly_sales,
       coalesce(f.is_holiday, t.is_holiday::INT, 0) AS is_holiday, file_id,
       if(file_id IS NULL, 'kept', if(sale_id IS NULL, 'inserted', 'updated')) AS outcome
FROM from_files f FULL JOIN from_table t USING (store_id, dept_id, week_date)
WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND week_date IS NOT NULL
