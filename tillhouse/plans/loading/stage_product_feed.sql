WITH
lines AS (SELECT DISTINCT line_id, row_batch_id, string_split(line, '|') AS f FROM feed_lines WHERE entity = 'product'),
checked AS (
    SELECT *, CASE
        WHEN f IS NULL OR len(f) <> 5 THEN 'malformed'
        WHEN f[1] = '' THEN 'no_key'
        WHEN length(f[1]) > 200 OR length(f[2]) > 200 OR length(f[3]) > 50 THEN 'too_long'
        WHEN f[4] <> '' AND (NOT regexp_full_match(f[4], ' *[+-]?\d+(\.\d+)? *')
                             OR TRY_CAST(f[4] AS DECIMAL(18, 2)) IS NULL)
          OR f[5] <> '' AND (NOT regexp_full_match(f[5], ' *[+-]?\d+(\.\d+)? *')
                             OR TRY_CAST(f[5] AS DECIMAL(18, 2)) IS NULL)
        THEN 'bad_value' END AS fault,
        min(line_id) OVER (PARTITION BY row_batch_id, f[1], fault) AS first_line_id,
        coalesce(fault, if(line_id > first_line_id, 'duplicate', 'staged')) AS status
    FROM lines
)
SELECT line_id, row_batch_id, status, f[1] AS row_key, nullif(f[2], '') AS name, nullif(f[3], '') AS category,
       TRY_CAST(f[4] AS DECIMAL(18, 2)) AS cost, TRY_CAST(f[5] AS DECIMAL(18, 2)) AS price
FROM (SELECT * REPLACE (if(status = 'staged', f, NULL) AS f) FROM checked)
