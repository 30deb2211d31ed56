WITH RECURSIVE ends AS (
    SELECT store_id, dept_id, max(week_date) AS last_date,
           list(weekly_sales ORDER BY week_date DESC, sale_id DESC, reading_id DESC)[1:52] AS y
    FROM joined_panel
    WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND week_date IS NOT NULL
    GROUP BY ALL
), readings AS (
    SELECT * FROM clean_covariates
    QUALIFY row_number() OVER (PARTITION BY store_id, week_date ORDER BY reading_id DESC) = 1
), fills AS (
    SELECT map(list(covariate), list(fill_value)) AS fill FROM covariate_medians
), ahead AS (
    SELECT store_id, dept_id, 0 AS horizon, last_date AS forecast_date, y
    FROM ends
    WHERE list_count(y) = 52
    UNION ALL
    SELECT a.store_id, dept_id, horizon + 1, d,
           list_prepend(intercept + list_inner_product(weights, [
               year(d), month(d), week(d), isodow(d) - 1, (day(d) = 1)::INT, (day(d + 1) = 1)::INT,
               quarter(d), coalesce(is_holiday, false)::INT,
               coalesce(temperature, fill['temperature']), coalesce(fuel_price, fill['fuel_price']),
               coalesce(cpi, fill['cpi']), coalesce(unemployment, fill['unemployment']),
               y[1], y[2], y[3], y[4], y[12], y[52],
               list_avg(y[1:3]), list_avg(y[1:7]), list_avg(y[1:13]),
               list_stddev_samp(y[1:3]), list_stddev_samp(y[1:7]), list_stddev_samp(y[1:13])
           ]), y)
    FROM (SELECT *, forecast_date + 7 AS d FROM ahead) a
    LEFT JOIN readings r ON r.store_id = a.store_id AND r.week_date = d
    JOIN linear_weights ON fitted_on = 'all'
    JOIN fills ON true
    WHERE horizon < 13
)
SELECT store_id, dept_id, horizon, forecast_date, y[1] AS pred
FROM ahead
WHERE horizon > 0
