SELECT week_date, count(*) AS n_rows, coalesce(sum(weekly_sales), 0) AS total
FROM clean_sales
WHERE week_date IS NOT NULL
GROUP BY week_date
