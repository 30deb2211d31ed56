SELECT *, if(other_mean > 0.005, holiday_mean / other_mean - 1, NULL) AS uplift
FROM (
    SELECT dept_id,
           count(*) FILTER (is_holiday = 1) AS holiday_rows,
           count(*) FILTER (is_holiday = 0) AS other_rows,
           avg(weekly_sales) FILTER (is_holiday = 1) AS holiday_mean,
           avg(weekly_sales) FILTER (is_holiday = 0) AS other_mean
    FROM joined_panel
    WHERE dept_id IS NOT NULL AND weekly_sales IS NOT NULL
    GROUP BY dept_id
)
