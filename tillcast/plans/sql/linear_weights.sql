-- Least squares by Gauss-Jordan elimination. A feature that earlier ones explain gets weight 0,
-- which predicts as the shortest weights do wherever that collinearity also holds outside training.
WITH RECURSIVE swept AS (
    SELECT fitted_on, 0 AS step, list(cells ORDER BY i) AS m,
           list(cells[i] ORDER BY i) AS variances, list(mean ORDER BY i) AS means
    FROM (SELECT fitted_on, i, list(covariance ORDER BY j) AS cells, any_value(mean) AS mean
          FROM model_covariances GROUP BY fitted_on, i)
    GROUP BY fitted_on
    UNION ALL
    SELECT fitted_on, k,
           [[CASE WHEN m[k][k] <= 1e-9 * variances[k] THEN if(r = k, 0, m[r][c])
                  WHEN r = k THEN m[k][c] / m[k][k]
                  ELSE m[r][c] - m[r][k] * m[k][c] / m[k][k]
             END FOR c IN range(1, 26)] FOR r IN range(1, 26)],
           variances, means
    FROM (SELECT *, step + 1 AS k FROM swept)
    WHERE k <= 24
)
SELECT fitted_on, [m[r][25] FOR r IN range(1, 25)] AS weights,
       means[25] - list_sum([m[r][25] * means[r] FOR r IN range(1, 25)]) AS intercept
FROM swept
WHERE step = 24
