-- The sales rows that have a store, a department and a date.
SELECT *
FROM clean_sales
WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND week_date IS NOT NULL
