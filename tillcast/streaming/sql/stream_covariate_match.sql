SELECT sale_id, reading_id, store_id, dept_id, week_date, weekly_sales,
       coalesce(s.is_holiday OR c.is_holiday, false)::INT AS is_holiday,
       temperature, fuel_price, cpi, unemployment
FROM clean_sales s JOIN clean_covariates c USING (store_id, week_date)
WHERE c.received_at BETWEEN s.received_at - INTERVAL 672 HOUR AND s.received_at + INTERVAL 672 HOUR
