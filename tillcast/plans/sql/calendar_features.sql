SELECT sale_id, week_date,
       year(week_date)::INT AS "year",
       month(week_date)::INT AS "month",
       week(week_date)::INT AS weekofyear,
       (isodow(week_date) - 1)::INT AS dayofweek,
       (day(week_date) = 1)::INT AS is_month_start,
       (day(week_date + 1) = 1)::INT AS is_month_end,
       quarter(week_date)::INT AS "quarter"
FROM dept_sales
