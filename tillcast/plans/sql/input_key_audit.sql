WITH keyed_sales AS (
    SELECT store_id, dept_id, week_date FROM dept_sales
    WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND week_date IS NOT NULL
), keyed_readings AS (
    SELECT store_id, week_date FROM store_covariates
    WHERE store_id IS NOT NULL AND week_date IS NOT NULL
)
SELECT 'sales_null_key' AS finding, count(*) - (SELECT count(*) FROM keyed_sales) AS n_rows
FROM dept_sales
UNION ALL
SELECT 'covariate_null_key', count(*) - (SELECT count(*) FROM keyed_readings) FROM store_covariates
UNION ALL
SELECT 'sales_repeated_key', count(*) - count(DISTINCT k) FROM keyed_sales k
UNION ALL
SELECT 'covariate_repeated_key', count(*) - count(DISTINCT k) FROM keyed_readings k
UNION ALL
SELECT 'sales_missing_amount', count(*) FROM clean_sales WHERE weekly_sales IS NULL
UNION ALL
SELECT 'sales_without_covariates', count(*) FROM joined_panel WHERE reading_id IS NULL
UNION ALL
SELECT 'sales_unlisted_store', count(*) FROM dept_sales ANTI JOIN stores USING (store_id)
UNION ALL
SELECT 'join_added_rows', count(*) - count(DISTINCT sale_id) FROM joined_panel
UNION ALL
SELECT 'holiday_conflict', count(*)
FROM joined_panel p
JOIN dept_sales s ON p.sale_id = s.sale_id
JOIN store_covariates c ON p.reading_id = c.reading_id
WHERE s.is_holiday <> c.is_holiday
