SELECT store_id, dept_id, week_date, weekly_sales, coalesce(is_holiday, false)::INT AS is_holiday,
       sale_id, count(*) OVER versions AS n_versions
FROM keyed_rows
WINDOW versions AS (PARTITION BY store_id, dept_id, week_date)
QUALIFY row_number() OVER (versions ORDER BY received_at DESC, sale_id DESC) = 1
