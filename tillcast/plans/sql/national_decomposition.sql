SELECT week_end, observed, trend, seasonal, residual
FROM weekly_components
WHERE grain = 'chain'
