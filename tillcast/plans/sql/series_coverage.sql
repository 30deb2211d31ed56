WITH runs AS (
    SELECT store_id, dept_id, count(*) - 1 AS gap
    FROM (SELECT *, sum(n_rows) OVER (PARTITION BY store_id, dept_id ORDER BY week_end) AS run
          FROM resample_weekly)
    GROUP BY store_id, dept_id, run
), spans AS (
    SELECT store_id, dept_id, min(week_date) AS first_date, max(week_date) AS last_date,
           count(*) AS n_rows
    FROM keyed_rows
    GROUP BY ALL
)
SELECT store_id, dept_id, first_date, last_date, n_rows, count(*) AS n_weeks,
       sum(gap)::BIGINT AS missing_weeks, max(gap) AS longest_gap,
       greatest(n_rows - 52, 0) AS rows_past_warmup
FROM spans JOIN runs USING (store_id, dept_id)
GROUP BY ALL
