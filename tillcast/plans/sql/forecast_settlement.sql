SELECT f.*, sum(weekly_sales) AS actual, pred - sum(weekly_sales) AS error
FROM recursive_forecast f
LEFT JOIN upsert_sales_files s
    ON s.store_id = f.store_id AND s.dept_id = f.dept_id
    AND date_trunc('week', week_date - 1) = date_trunc('week', forecast_date - 1)
GROUP BY f.store_id, f.dept_id, horizon, forecast_date, pred
