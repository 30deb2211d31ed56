WITH required AS (
    SELECT drop_id, unnest(['train.csv', 'features.csv', 'stores.csv']) AS file_name
    FROM (SELECT DISTINCT drop_id FROM csv_files)
), found AS (
    SELECT drop_id, file_name, max(s.file_id) AS file_id,
           coalesce(arg_max(s.status, s.file_id), 'missing') AS status
    FROM required LEFT JOIN csv_file_status s USING (drop_id, file_name)
    GROUP BY drop_id, file_name
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY drop_id) AS usable
FROM found
