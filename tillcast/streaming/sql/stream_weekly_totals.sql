SELECT store_id, week_end, count(*) AS n_rows, coalesce(sum(weekly_sales), 0) AS total
FROM clean_sales
WHERE store_id IS NOT NULL AND week_date IS NOT NULL
GROUP BY ALL
