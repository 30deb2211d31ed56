-- Covariances of the features and the label, over the train rows and over all rows.
SELECT fitted_on, i, j, covar_pop(x[i], x[j]) AS covariance, corr(x[i], x[j]) AS correlation,
       avg(x[i]) AS mean
FROM model_rows, range(1, 26) AS a(i), range(1, 26) AS b(j),
     (VALUES ('train'), ('all')) AS bases(fitted_on)
WHERE fitted_on IN ("subset", 'all')
GROUP BY fitted_on, i, j
