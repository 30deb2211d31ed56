WITH arrivals AS (
    SELECT *, received_at > max(received_at) OVER () - INTERVAL 28 DAY AS is_new
    FROM dept_sales
), reach AS (
    SELECT sale_id, is_new,
           store_id IS NOT NULL AND dept_id IS NOT NULL AND bool_or(is_new) OVER (
               PARTITION BY store_id, dept_id ORDER BY week_date NULLS LAST, sale_id
               ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING
           ) AS is_shifted
    FROM arrivals
)
SELECT h.*, if(is_new, 'inserted', 'updated') AS outcome
FROM sales_history h
JOIN reach ON h.sale_id = reach.sale_id
WHERE is_new OR is_shifted
