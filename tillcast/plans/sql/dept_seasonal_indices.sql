SELECT dept_id, phase::INT AS phase, min(week_end) AS first_week, count(*) AS n_weeks,
       any_value(seasonal) AS seasonal_index
FROM weekly_components
WHERE grain = 'dept' AND n >= 104
GROUP BY ALL
