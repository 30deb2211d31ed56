SELECT week_date, count(*) AS n_rows,
       count(*) FILTER (weekly_sales < lower_bound) AS rows_below,
       count(*) FILTER (weekly_sales > upper_bound) AS rows_above,
       1 - (rows_below + rows_above) / n_rows AS coverage,
       avg(upper_bound) - avg(lower_bound) AS mean_width
FROM prediction_intervals
GROUP BY week_date
