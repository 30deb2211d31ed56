-- Each data line of a readable file: the text of its known fields, and any reason to reject it.
WITH nulled AS (
    SELECT file_id, file_name, received_at, line_text, header AS h,
           [if(f IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, f) FOR f IN fields] AS v
    FROM csv_lines JOIN csv_file_status USING (file_id)
    WHERE status = 'ok' AND line_no > 1
), named AS (
    SELECT *,
           v[list_position(h, 'Store')] AS store,
           if(file_name = 'train.csv', v[list_position(h, 'Dept')], NULL) AS dept,
           if(file_name = 'stores.csv', v[list_position(h, 'Area')], NULL) AS area,
           if(file_name = 'stores.csv', NULL, v[list_position(h, 'Date')]) AS dated,
           CASE file_name
               WHEN 'train.csv' THEN
                   [v[coalesce(list_position(h, 'Weekly_Sales'), list_position(h, 'weekly_sales'))]]
               WHEN 'features.csv' THEN
                   [v[list_position(h, n)]
                    FOR n IN ['Temperature', 'Fuel_Price', 'CPI', 'Unemployment', 'Promo_Spend']]
           END AS numbers,
           coalesce(lower(v[list_position(h, 'IsHoliday')]) IN ('true', '1', 'yes'), false)::INT
               AS is_holiday,
           v[list_position(h, 'Name')] AS store_name,
           v[list_position(h, 'Format')] AS store_format
    FROM nulled
)
SELECT * EXCLUDE (h, v),
       CASE WHEN len(v) IS DISTINCT FROM len(h) THEN 'malformed'
            WHEN list_bool_or([
                NOT regexp_full_match(t, '[+-]?[0-9]+') OR try_cast(t AS BIGINT) IS NULL
                FOR t IN [store, dept, area] IF t IS NOT NULL
            ]) THEN 'bad_integer'
            WHEN dated IS DISTINCT FROM strftime(try_cast(dated AS DATE), '%Y-%m-%d')
                OR NOT regexp_full_match(dated, '[0-9]{4}-..-..') OR dated < '0001' THEN 'bad_date'
            WHEN NOT list_bool_and([
                regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                FOR t IN numbers
            ]) THEN 'bad_number'
       END AS reason
FROM named
