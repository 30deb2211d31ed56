SELECT row_number() OVER (ORDER BY store_id NULLS LAST, dept_id NULLS LAST, week_date NULLS LAST,
                                   sale_id, reading_id NULLS LAST) - 1 AS row_no,
       sale_id, reading_id, store_id, dept_id, week_date, weekly_sales
FROM joined_panel
