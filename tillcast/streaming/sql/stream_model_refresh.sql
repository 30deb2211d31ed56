SELECT count(*) FILTER ("subset" = 'train') AS train_rows,
       sqrt(avg((pred - weekly_sales) ^ 2) FILTER ("subset" = 'train')) AS train_rmse,
       count(*) FILTER ("subset" = 'test') AS test_rows,
       sqrt(avg((pred - weekly_sales) ^ 2) FILTER ("subset" = 'test')) AS test_rmse
FROM saved_model_scoring
