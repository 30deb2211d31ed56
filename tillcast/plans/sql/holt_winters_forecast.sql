WITH RECURSIVE histories AS (
    SELECT store_id, dept_id, list(total ORDER BY week_end) AS y, max(week_end) AS last_week
    FROM resample_weekly
    GROUP BY ALL
    HAVING count(*) >= 104
), smoothed AS (
    SELECT *, list_avg(y[1:52]) AS l, (list_avg(y[53:104]) - list_avg(y[1:52])) / 52 AS b,
           [v - list_avg(y[1:52]) FOR v IN y[1:52]] AS s
    FROM histories
    UNION ALL
    SELECT store_id, dept_id, y, last_week, new_l, 0.05 * (new_l - l) + 0.95 * b,
           list_append(s, 0.2 * (y[len(s) + 1] - new_l) + 0.8 * s[-52])
    FROM (SELECT *, 0.3 * (y[len(s) + 1] - s[-52]) + 0.7 * (l + b) AS new_l FROM smoothed)
    WHERE len(s) < len(y)
)
SELECT store_id, dept_id, h::INT AS horizon, last_week + 7 * h::INT AS week_end,
       l + h * b + s[len(y) - 52 + h] AS pred
FROM smoothed, range(1, 14) AS horizons(h)
WHERE len(s) = len(y)
