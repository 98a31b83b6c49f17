WITH
lines AS (
    SELECT DISTINCT line_id, row_batch_id, string_split(line, '|') AS f FROM feed_lines
    WHERE entity = 'inventory'
),
checked AS (
    SELECT *, CASE
        WHEN f IS NULL OR len(f) <> 4 THEN 'malformed'
        WHEN f[1] = '' THEN 'no_key'
        WHEN length(f[1]) > 200 THEN 'too_long'
        WHEN f[2] <> '' AND (NOT regexp_full_match(f[2], ' *[+-]?\d+ *') OR TRY_CAST(f[2] AS BIGINT) IS NULL)
          OR f[3] <> '' AND (NOT regexp_full_match(f[3], ' *[+-]?\d+ *') OR TRY_CAST(f[3] AS BIGINT) IS NULL)
          OR f[4] <> '' AND (NOT regexp_full_match(f[4], ' *[+-]?\d+ *') OR TRY_CAST(f[4] AS INT) IS NULL)
        THEN 'bad_value' END AS fault,
        min(line_id) OVER (PARTITION BY row_batch_id, f[1], fault) AS first_line_id,
        coalesce(fault, if(line_id > first_line_id, 'duplicate', 'staged')) AS status
    FROM lines
)
SELECT line_id, row_batch_id, status, f[1] AS row_key, TRY_CAST(f[2] AS BIGINT) AS store_key,
       TRY_CAST(f[3] AS BIGINT) AS product_key, TRY_CAST(f[4] AS INT) AS in_stock
FROM (SELECT * REPLACE (if(status = 'staged', f, NULL) AS f) FROM checked)
