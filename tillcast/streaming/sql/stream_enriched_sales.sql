SELECT sale_id, reading_id, store_id, dept_id, week_date, weekly_sales,
       "year", "month", weekofyear, dayofweek, is_month_start, is_month_end, "quarter",
       is_holiday, temperature, fuel_price, cpi, unemployment,
       promo_spend, store_name, store_format, floor_area
FROM filled_panel
