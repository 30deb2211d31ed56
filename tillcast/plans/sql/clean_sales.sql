-- The sales with NaN as null, and the Monday that ends each row's week.
SELECT * REPLACE (if(isnan(weekly_sales), NULL, weekly_sales) AS weekly_sales),
       week_date + ((8 - isodow(week_date)) % 7)::INT AS week_end
FROM dept_sales
