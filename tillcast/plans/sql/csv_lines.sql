-- Every non-empty line of every file, with its unquoted fields, or null if its quoting is broken.
WITH files AS (
    SELECT DISTINCT file_id, [
        part FOR part IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
        IF part <> ''
    ] AS parts
    FROM csv_files
), numbered AS (
    SELECT file_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line_text FROM files
)
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN [
           if(starts_with(f, '"'), replace(f[2:-3], '""', '"'), left(f, -1))
           FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),')
       ] END AS fields
FROM numbered
