-- The names of the 24 features and of the label, numbered from 1.
SELECT unnest(range(1, 26)) AS i,
       unnest(['year', 'month', 'weekofyear', 'dayofweek', 'is_month_start', 'is_month_end',
               'quarter', 'is_holiday', 'temperature', 'fuel_price', 'cpi', 'unemployment',
               'lag_1', 'lag_2', 'lag_3', 'lag_4', 'lag_12', 'lag_52',
               'rolling_mean_3', 'rolling_mean_7', 'rolling_mean_13',
               'rolling_std_3', 'rolling_std_7', 'rolling_std_13', 'weekly_sales']) AS feature
