SELECT a.store_id, a.week_end, a.observed AS total, b.observed AS year_ago,
       if(b.observed > 0.005, a.observed / b.observed - 1, NULL) AS growth
FROM weekly_grids a
LEFT JOIN weekly_grids b
    ON a.grain = b.grain AND a.store_id = b.store_id AND a.week_end - 364 = b.week_end
WHERE a.grain = 'store'
