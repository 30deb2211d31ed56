SELECT unnest(['temperature', 'fuel_price', 'cpi', 'unemployment']) AS covariate,
       unnest(counts) AS n_values,
       n_rows - unnest(counts) AS n_missing,
       coalesce(unnest(medians), 0) AS fill_value
FROM (
    SELECT count(*) AS n_rows,
           [count(temperature), count(fuel_price), count(cpi), count(unemployment)] AS counts,
           [median(temperature), median(fuel_price), median(cpi), median(unemployment)] AS medians
    FROM joined_panel
)
