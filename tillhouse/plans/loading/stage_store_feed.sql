WITH
lines AS (SELECT DISTINCT line_id, row_batch_id, string_split(line, '|') AS f FROM feed_lines WHERE entity = 'store'),
checked AS (
    SELECT *, CASE
        WHEN f IS NULL OR len(f) <> 4 THEN 'malformed'
        WHEN f[1] = '' THEN 'no_key'
        WHEN length(f[1]) > 200 OR greatest(length(f[2]), length(f[3]), length(f[4])) > 50 THEN 'too_long' END AS fault,
        min(line_id) OVER (PARTITION BY row_batch_id, f[1], fault) AS first_line_id,
        coalesce(fault, if(line_id > first_line_id, 'duplicate', 'staged')) AS status
    FROM lines
)
SELECT line_id, row_batch_id, status, f[1] AS row_key,
       nullif(f[2], '') AS name, nullif(f[3], '') AS city, nullif(f[4], '') AS location
FROM (SELECT * REPLACE (if(status = 'staged', f, NULL) AS f) FROM checked)
