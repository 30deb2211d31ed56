SELECT *, (test_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM (
    SELECT feature,
           avg(x[i]) FILTER ("subset" = 'train') AS train_mean,
           stddev_samp(x[i]) FILTER ("subset" = 'train') AS train_std,
           avg(x[i]) FILTER ("subset" = 'test') AS test_mean,
           stddev_samp(x[i]) FILTER ("subset" = 'test') AS test_std
    FROM model_columns LEFT JOIN model_rows ON true
    GROUP BY feature
)
