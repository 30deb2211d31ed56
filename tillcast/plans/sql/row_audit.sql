SELECT (SELECT count(*) FROM dept_sales) AS sales_rows,
       (SELECT count(*) FROM joined_panel) AS joined_rows,
       (SELECT count(*) FROM joined_panel) - count(*) AS dropped_rows,
       count(*) AS kept_rows,
       max(cutoff_date) AS cutoff_date,
       count(*) FILTER ("subset" = 'train') AS train_rows,
       count(*) FILTER ("subset" = 'test') AS test_rows,
       24 AS n_features
FROM time_split
