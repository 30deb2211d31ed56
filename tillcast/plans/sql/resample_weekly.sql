SELECT store_id, dept_id, week_end, n_rows, observed AS total
FROM weekly_grids
WHERE grain = 'series'
