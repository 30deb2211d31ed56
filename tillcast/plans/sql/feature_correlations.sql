SELECT a.feature AS feature_a, b.feature AS feature_b,
       if(isnan(c.correlation), NULL, c.correlation) AS correlation
FROM model_columns a
JOIN model_columns b ON a.i < b.i
LEFT JOIN model_covariances c ON c.i = a.i AND c.j = b.i AND fitted_on = 'train'
