WITH residuals AS (
    SELECT store_id, dept_id, weekly_sales - pred AS residual
    FROM saved_model_scoring
    WHERE "subset" = 'train'
), own AS (
    SELECT store_id, dept_id, quantile_cont(residual, [0.05, 0.95]) AS own_margins
    FROM residuals
    GROUP BY ALL
    HAVING count(*) >= 20
), overall AS (
    SELECT quantile_cont(residual, [0.05, 0.95]) AS margins FROM residuals
)
SELECT f.*, pred + coalesce(own_margins, margins)[1] AS lower_bound,
       pred + coalesce(own_margins, margins)[2] AS upper_bound,
       if(own_margins IS NULL, 'global', 'series') AS basis
FROM linear_forecast f LEFT JOIN own USING (store_id, dept_id), overall
