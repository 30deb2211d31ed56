-- The date at each tenth of the feature rows, in whole-number arithmetic.
WITH ranked AS (
    SELECT week_date, lead(week_date, 1, week_date) OVER w AS next_date,
           row_number() OVER w - 1 AS place, count(*) OVER () - 1 AS last_place
    FROM feature_table
    WINDOW w AS (ORDER BY week_date)
)
SELECT tenths,
       week_date + ((next_date - week_date) * (tenths * last_place % 10) // 10)::INT AS cutoff_date
FROM ranked, range(5, 11) AS shares(tenths)
WHERE place = tenths * last_place // 10
