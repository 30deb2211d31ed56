SELECT sale_id, store_id, dept_id, week_date, weekly_sales, COLUMNS('^rolling_')
FROM sales_history
