SELECT dept_id, week_end, observed, centered_trend, trend
FROM weekly_components
WHERE grain = 'dept'
