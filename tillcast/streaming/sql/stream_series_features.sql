SELECT store_id, dept_id, len(y) AS n_rows, last_date,
       y[1] AS lag_1, y[2] AS lag_2, y[3] AS lag_3, y[4] AS lag_4, y[12] AS lag_12, y[52] AS lag_52,
       if(list_count(y[1:3]) = 3, list_avg(y[1:3]), NULL) AS rolling_mean_3,
       if(list_count(y[1:7]) = 7, list_avg(y[1:7]), NULL) AS rolling_mean_7,
       if(list_count(y[1:13]) = 13, list_avg(y[1:13]), NULL) AS rolling_mean_13,
       if(list_count(y[1:3]) = 3, list_stddev_samp(y[1:3]), NULL) AS rolling_std_3,
       if(list_count(y[1:7]) = 7, list_stddev_samp(y[1:7]), NULL) AS rolling_std_7,
       if(list_count(y[1:13]) = 13, list_stddev_samp(y[1:13]), NULL) AS rolling_std_13
FROM (
    SELECT store_id, dept_id, max(week_date) AS last_date,
           list(weekly_sales ORDER BY week_date DESC, sale_id DESC) AS y
    FROM keyed_rows
    GROUP BY ALL
)
