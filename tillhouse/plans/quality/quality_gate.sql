SELECT table_name, row_batch_id, count(*) AS staged, count(*) FILTER (bad) AS bad_rows, bad_rows > 0 AS has_errors
FROM (
    SELECT 'stg_product' AS table_name, row_batch_id,
           name || category IS NULL OR (cost >= 0 AND price >= 0) IS NOT TRUE AS bad
    FROM stg_product
    UNION ALL SELECT 'stg_store', row_batch_id, name || city || location IS NULL FROM stg_store
    UNION ALL SELECT 'stg_sales', row_batch_id, unknown_product OR units_sold IS NULL FROM checked_sales
)
GROUP BY table_name, row_batch_id
