WITH pairs AS (
    SELECT store_id, dept_id, weekly_sales, unnest([1, 2, 3, 4, 12, 52]) AS lag_rows,
           unnest([lag_1, lag_2, lag_3, lag_4, lag_12, lag_52]) AS earlier
    FROM sales_history
    WHERE store_id IS NOT NULL AND dept_id IS NOT NULL
)
SELECT store_id, dept_id, lag_rows, count(weekly_sales + earlier) AS n_pairs,
       if(n_pairs < 3 OR isnan(corr(weekly_sales, earlier)), NULL, corr(weekly_sales, earlier))
           AS correlation
FROM pairs
GROUP BY store_id, dept_id, lag_rows
