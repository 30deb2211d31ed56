SELECT file_id, try_cast(store AS BIGINT) AS store_id, try_cast(dept AS BIGINT) AS dept_id,
       try_cast(dated AS DATE) AS week_date, try_cast(numbers[1] AS DOUBLE) AS weekly_sales,
       is_holiday
FROM csv_fields
WHERE file_name = 'train.csv' AND reason IS NULL
