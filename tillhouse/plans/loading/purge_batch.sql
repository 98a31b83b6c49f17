SELECT *
FROM (
    SELECT 'stg_product' AS table_name, id, row_key, row_batch_id FROM stg_product
    UNION ALL SELECT 'stg_store', id, row_key, row_batch_id FROM stg_store
    UNION ALL SELECT 'stg_sales', id, row_key, row_batch_id FROM stg_sales
    UNION ALL SELECT 'stg_inventory', id, row_key, row_batch_id FROM stg_inventory
)
QUALIFY row_batch_id > min(row_batch_id) OVER ()
