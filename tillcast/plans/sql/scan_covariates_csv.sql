SELECT file_id, try_cast(store AS BIGINT) AS store_id, try_cast(dated AS DATE) AS week_date,
       try_cast(numbers[1] AS DOUBLE) AS temperature, try_cast(numbers[2] AS DOUBLE) AS fuel_price,
       try_cast(numbers[3] AS DOUBLE) AS cpi, try_cast(numbers[4] AS DOUBLE) AS unemployment,
       try_cast(numbers[5] AS DOUBLE) AS promo_spend, is_holiday
FROM csv_fields
WHERE file_name = 'features.csv' AND reason IS NULL
