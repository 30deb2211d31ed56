-- The panel with all its features, before incomplete rows are dropped.
SELECT sale_id, reading_id, store_id, dept_id, week_date, weekly_sales,
       "year", "month", weekofyear, dayofweek, is_month_start, is_month_end, "quarter",
       is_holiday, temperature, fuel_price, cpi, unemployment,
       promo_spend, store_name, store_format, floor_area,
       lag(amount, 1) OVER w AS lag_1,
       lag(amount, 2) OVER w AS lag_2,
       lag(amount, 3) OVER w AS lag_3,
       lag(amount, 4) OVER w AS lag_4,
       lag(amount, 12) OVER w AS lag_12,
       lag(amount, 52) OVER w AS lag_52,
       if(count(amount) OVER w3 = 3, avg(amount) OVER w3, NULL) AS rolling_mean_3,
       if(count(amount) OVER w7 = 7, avg(amount) OVER w7, NULL) AS rolling_mean_7,
       if(count(amount) OVER w13 = 13, avg(amount) OVER w13, NULL) AS rolling_mean_13,
       if(count(amount) OVER w3 = 3, stddev_samp(amount) OVER w3, NULL) AS rolling_std_3,
       if(count(amount) OVER w7 = 7, stddev_samp(amount) OVER w7, NULL) AS rolling_std_7,
       if(count(amount) OVER w13 = 13, stddev_samp(amount) OVER w13, NULL) AS rolling_std_13
FROM (SELECT *, if(store_id IS NULL OR dept_id IS NULL, NULL, weekly_sales) AS amount
      FROM filled_panel)
WINDOW w AS (PARTITION BY store_id, dept_id ORDER BY week_date NULLS LAST, sale_id, reading_id),
       w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w13 AS (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
