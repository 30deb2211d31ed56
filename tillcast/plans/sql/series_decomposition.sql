SELECT store_id, dept_id, week_end, observed, trend, seasonal, residual,
       observed - seasonal AS adjusted
FROM weekly_components
WHERE grain = 'series'
