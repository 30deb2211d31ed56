WITH gaps AS (
    SELECT row_number() OVER () AS row_no,
           COLUMNS('^(store_|dept_id|week_date|weekly_sales|promo_|floor_|lag_|rolling_)') IS NULL
    FROM panel_history
), cells AS (
    SELECT *, count(*) FILTER (is_gap) OVER (PARTITION BY row_no) AS row_gaps
    FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE is_gap)
)
SELECT column_name, count(*) FILTER (is_gap) AS null_rows,
       count(*) FILTER (is_gap AND row_gaps = 1) AS sole_rows
FROM cells
GROUP BY column_name
