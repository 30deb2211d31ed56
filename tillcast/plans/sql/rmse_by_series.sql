SELECT f.store_id, f.dept_id, count(*) AS n_rows,
       sqrt(avg((pred - f.weekly_sales) ^ 2)) AS rmse,
       avg(abs(pred - f.weekly_sales)) AS mae,
       avg(pred - f.weekly_sales) AS bias,
       sqrt(avg((lag_1 - f.weekly_sales) ^ 2)) AS naive_rmse
FROM linear_forecast f JOIN feature_table USING (sale_id, reading_id)
GROUP BY ALL
