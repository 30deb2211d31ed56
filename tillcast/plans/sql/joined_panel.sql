SELECT sale_id, reading_id, s.store_id, dept_id, s.week_date, weekly_sales,
       coalesce(s.is_holiday OR c.is_holiday, false)::INT AS is_holiday,
       temperature, fuel_price, cpi, unemployment, promo_spend,
       store_name, store_format, floor_area
FROM clean_sales s
LEFT JOIN clean_covariates c
    ON s.store_id IS NOT DISTINCT FROM c.store_id AND s.week_date IS NOT DISTINCT FROM c.week_date
LEFT JOIN stores t ON s.store_id = t.store_id
