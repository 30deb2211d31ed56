-- Weekly totals without gaps, for the chain, each store, each department and each series.
WITH members AS (
    SELECT unnest(['chain', 'store', 'dept', 'series']) AS grain,
           unnest([0, s.store_id, 0, s.store_id]) AS store_id,
           unnest([0, 0, s.dept_id, s.dept_id]) AS dept_id,
           week_end, weekly_sales
    FROM clean_sales s
), weeks AS (
    SELECT grain, store_id, dept_id,
           unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM members
    WHERE store_id IS NOT NULL AND dept_id IS NOT NULL
    GROUP BY grain, store_id, dept_id
)
SELECT grain, store_id, dept_id, week_end, count(members.grain) AS n_rows,
       coalesce(sum(weekly_sales), 0) AS observed
FROM weeks LEFT JOIN members USING (grain, store_id, dept_id, week_end)
GROUP BY ALL
