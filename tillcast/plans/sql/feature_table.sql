SELECT * EXCLUDE (promo_spend, store_name, store_format, floor_area)
FROM panel_history
WHERE COLUMNS(*) IS NOT NULL
