SELECT week_date, count(*) AS n_rows, sum(weekly_sales) AS actual, sum(pred) AS predicted,
       sqrt(avg((pred - weekly_sales) ^ 2)) AS rmse
FROM linear_forecast
GROUP BY week_date
