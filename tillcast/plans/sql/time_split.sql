SELECT sale_id, reading_id, store_id, dept_id, week_date, weekly_sales, cutoff_date,
       if(week_date <= cutoff_date, 'train', 'test') AS "subset",
       f.* EXCLUDE (sale_id, reading_id, store_id, dept_id, week_date, weekly_sales)
FROM feature_table f
JOIN date_cutoffs ON tenths = 8
