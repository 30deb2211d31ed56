-- The covariates with NaN as null.
SELECT * REPLACE (
    if(isnan(temperature), NULL, temperature) AS temperature,
    if(isnan(fuel_price), NULL, fuel_price) AS fuel_price,
    if(isnan(cpi), NULL, cpi) AS cpi,
    if(isnan(unemployment), NULL, unemployment) AS unemployment,
    if(isnan(promo_spend), NULL, promo_spend) AS promo_spend
)
FROM store_covariates
