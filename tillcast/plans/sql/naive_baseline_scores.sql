WITH rules AS (
    SELECT unnest(range(1, 7)) AS i,
           unnest(['train_mean', 'lag_1', 'lag_52',
                   'rolling_mean_3', 'rolling_mean_7', 'rolling_mean_13']) AS baseline
), guesses AS (
    SELECT weekly_sales AS y,
           [(SELECT avg(weekly_sales) FROM time_split WHERE "subset" = 'train'), lag_1, lag_52,
            rolling_mean_3, rolling_mean_7, rolling_mean_13] AS guess
    FROM time_split
    WHERE "subset" = 'test'
)
SELECT baseline, count(y) AS test_rows, sqrt(avg((guess[i] - y) ^ 2)) AS rmse,
       avg(abs(guess[i] - y)) AS mae, avg(guess[i] - y) AS bias
FROM rules LEFT JOIN guesses ON true
GROUP BY baseline
