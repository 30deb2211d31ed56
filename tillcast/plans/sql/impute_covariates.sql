SELECT sale_id, reading_id, store_id, week_date,
       temperature, fuel_price, cpi, unemployment, n_filled
FROM filled_panel
