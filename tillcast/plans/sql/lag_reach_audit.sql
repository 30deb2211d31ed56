WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY store_id, dept_id ORDER BY week_date, sale_id) AS place
    FROM keyed_rows
), pairs AS (
    SELECT a.store_id, lag_rows, a.week_date - b.week_date AS reach
    FROM (SELECT *, unnest([1, 2, 3, 4, 12, 52]) AS lag_rows FROM placed) a
    JOIN placed b
        ON a.store_id = b.store_id AND a.dept_id = b.dept_id AND a.place - lag_rows = b.place
)
SELECT store_id, lag_rows, count(*) AS n_pairs,
       count(*) FILTER (reach = 7 * lag_rows) AS exact_pairs,
       count(*) FILTER (reach < 7 * lag_rows) AS shorter_pairs,
       count(*) FILTER (reach > 7 * lag_rows) AS longer_pairs,
       max(reach)::INT AS max_days
FROM pairs
GROUP BY ALL
