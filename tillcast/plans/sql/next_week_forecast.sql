SELECT * EXCLUDE (horizon)
FROM recursive_forecast
WHERE horizon = 1
