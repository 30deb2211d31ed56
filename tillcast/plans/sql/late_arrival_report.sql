WITH versions AS (
    SELECT store_id, received_at::DATE - week_date AS delay, row_number() OVER w > 1 AS is_repeat,
           weekly_sales IS NOT DISTINCT FROM lag(weekly_sales) OVER w AS unchanged
    FROM keyed_rows
    WINDOW w AS (PARTITION BY store_id, dept_id, week_date ORDER BY received_at, sale_id)
)
SELECT store_id, count(*) AS n_rows, count(*) FILTER (delay > 7) AS late_rows,
       max(delay)::INT AS max_delay_days,
       count(*) FILTER (is_repeat AND unchanged) AS resent_rows,
       count(*) FILTER (is_repeat AND NOT unchanged) AS corrected_rows
FROM versions
GROUP BY store_id
