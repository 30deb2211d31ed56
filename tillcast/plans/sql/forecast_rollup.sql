SELECT grain, member, week_date, count(*) AS n_rows, sum(weekly_sales) AS actual,
       sum(pred) AS predicted
FROM (
    SELECT *, unnest(['chain', 'format', 'store']) AS grain,
           unnest(['all', store_format, store_id::VARCHAR]) AS member
    FROM linear_forecast JOIN stores USING (store_id)
)
GROUP BY ALL
