-- The additive decomposition of every weekly grid.
WITH placed AS (
    SELECT *, row_number() OVER (g ORDER BY week_end) - 1 AS t, count(*) OVER g AS n
    FROM weekly_grids
    WINDOW g AS (PARTITION BY grain, store_id, dept_id)
), centred AS (
    SELECT *, CASE WHEN t BETWEEN 26 AND n - 27 THEN
                  (avg(observed) OVER (o ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING)
                   + avg(observed) OVER (o ROWS BETWEEN 25 PRECEDING AND 26 FOLLOWING)) / 2
              END AS centered_trend
    FROM placed
    WINDOW o AS (PARTITION BY grain, store_id, dept_id ORDER BY t)
), ends AS (
    SELECT *, if(t BETWEEN 26 AND least(77, n - 28), centered_trend, NULL) AS early,
           if(t BETWEEN greatest(26, n - 79) AND n - 28, centered_trend, NULL) AS late
    FROM centred
), trended AS (
    SELECT *, t % 52 AS phase,
           CASE WHEN n < 104 THEN NULL
                WHEN t < 26 THEN regr_intercept(early, t) OVER e + t * regr_slope(early, t) OVER e
                WHEN t > n - 27 THEN regr_intercept(late, t) OVER e + t * regr_slope(late, t) OVER e
                ELSE centered_trend
           END AS trend
    FROM ends
    WINDOW e AS (PARTITION BY grain, store_id, dept_id)
), phases AS (
    SELECT grain, store_id, dept_id, phase,
           avg(observed - trend)
           - avg(avg(observed - trend)) OVER (PARTITION BY grain, store_id, dept_id) AS seasonal
    FROM trended
    GROUP BY grain, store_id, dept_id, phase
)
SELECT * EXCLUDE (early, late), observed - trend - seasonal AS residual
FROM trended JOIN phases USING (grain, store_id, dept_id, phase)
