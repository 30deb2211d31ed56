SELECT row_number() OVER (
           PARTITION BY week_date ORDER BY abs(pred - weekly_sales) DESC, sale_id, reading_id
       )::INT AS miss_rank,
       *, pred - weekly_sales AS error
FROM linear_forecast
QUALIFY miss_rank <= 10
