SELECT table_name, row_batch_id, column_name, count(*) AS staged, count(*) FILTER (missing) AS nulls,
       min(id) FILTER (missing) AS first_staged_id
FROM (
    SELECT 'stg_product' AS table_name, row_batch_id, id, unnest(['cost', 'price']) AS column_name,
           unnest([cost IS NULL, price IS NULL]) AS missing
    FROM stg_product
    UNION ALL
    SELECT 'stg_store', row_batch_id, id, unnest(['name', 'city', 'location']),
           unnest([name IS NULL, city IS NULL, location IS NULL])
    FROM stg_store
    UNION ALL
    SELECT 'stg_sales', row_batch_id, id, unnest(['sale_date', 'receipt', 'store_key', 'product_key', 'units_sold']),
           unnest([sale_date IS NULL, receipt IS NULL, store_key IS NULL, product_key IS NULL, units_sold IS NULL])
    FROM stg_sales
    UNION ALL
    SELECT 'stg_inventory', row_batch_id, id, unnest(['store_key', 'product_key', 'in_stock']),
           unnest([store_key IS NULL, product_key IS NULL, in_stock IS NULL])
    FROM stg_inventory
)
GROUP BY ALL
