-- The panel with its covariates filled and its calendar features.
SELECT p.* REPLACE (
           coalesce(p.temperature, median(p.temperature) OVER (), 0) AS temperature,
           coalesce(p.fuel_price, median(p.fuel_price) OVER (), 0) AS fuel_price,
           coalesce(p.cpi, median(p.cpi) OVER (), 0) AS cpi,
           coalesce(p.unemployment, median(p.unemployment) OVER (), 0) AS unemployment
       ),
       (4 - list_count([p.temperature, p.fuel_price, p.cpi, p.unemployment]))::INT AS n_filled,
       c.* EXCLUDE (sale_id, week_date)
FROM joined_panel p
JOIN calendar_features c ON p.sale_id = c.sale_id
