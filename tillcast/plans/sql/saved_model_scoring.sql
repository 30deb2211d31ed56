SELECT sale_id, reading_id, store_id, dept_id, week_date, weekly_sales, "subset",
       intercept + list_inner_product(weights, x[1:24]) AS pred
FROM model_rows JOIN linear_weights ON fitted_on = 'train'
