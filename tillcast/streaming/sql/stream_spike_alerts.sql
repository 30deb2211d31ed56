SELECT sale_id, store_id, dept_id, week_date, weekly_sales,
       avg(weekly_sales) OVER recent AS recent_mean,
       stddev_samp(weekly_sales) OVER recent AS recent_std
FROM clean_sales
WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND weekly_sales IS NOT NULL
WINDOW recent AS (PARTITION BY store_id, dept_id ORDER BY received_at, sale_id
                  ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 13 AND abs(weekly_sales - recent_mean) > 4 * recent_std + 0.005
