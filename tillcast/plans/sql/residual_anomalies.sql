SELECT store_id, week_end, observed, trend + seasonal AS expected, residual,
       (residual - avg(residual) OVER store) / stddev_samp(residual) OVER store AS z_score
FROM store_decomposition
WINDOW store AS (PARTITION BY store_id)
QUALIFY stddev_samp(residual) OVER store >= 0.01 AND abs(z_score) > 3
