WITH from_files AS (
    SELECT DISTINCT ON (store_id, week_date) *
    FROM scan_covariates_csv JOIN csv_file_status USING (file_id)
    ORDER BY received_at DESC, file_id DESC, temperature DESC NULLS LAST,
             fuel_price DESC NULLS LAST, cpi DESC NULLS LAST, unemployment DESC NULLS LAST,
             promo_spend DESC NULLS LAST, is_holiday DESC
), from_table AS (
    SELECT DISTINCT ON (store_id, week_date) *
    FROM clean_covariates
    ORDER BY received_at DESC, reading_id DESC
)
SELECT store_id, week_date,
       if(file_id IS NULL, t.temperature, f.temperature) AS temperature,
       if(file_id IS NULL, t.fuel_price, f.fuel_price) AS fuel_price,
       if(file_id IS NULL, t.cpi, f.cpi) AS cpi,
       if(file_id IS NULL, t.unemployment, f.unemployment) AS unemployment,
       if(file_id IS NULL, t.promo_spend, f.promo_spend) AS promo_spend,
       coalesce(f.is_holiday, t.is_holiday::INT, 0) AS is_holiday, file_id,
       if(file_id IS NULL, 'kept', if(reading_id IS NULL, 'inserted', 'updated')) AS outcome
FROM from_files f FULL JOIN from_table t USING (store_id, week_date)
WHERE store_id IS NOT NULL AND week_date IS NOT NULL
