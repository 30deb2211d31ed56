SELECT store_id, dept_id, n_weeks,
       if(with_season >= 1e-6, greatest(1 - alone / with_season, 0), NULL) AS seasonal_strength,
       if(with_trend >= 1e-6, greatest(1 - alone / with_trend, 0), NULL) AS trend_strength
FROM (
    SELECT store_id, dept_id, count(*) AS n_weeks, var_samp(residual) AS alone,
           var_samp(seasonal + residual) AS with_season, var_samp(trend + residual) AS with_trend
    FROM series_decomposition
    GROUP BY ALL
)
WHERE n_weeks >= 104
