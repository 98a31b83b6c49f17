SELECT entity, id, row_key, if(key_value IS NULL, 'not_integer', 'collision') AS problem, key_value,
       (SELECT count(*) FROM staged_facts f WHERE if(d.entity = 'store', store_key, product_key) = key_value)
           AS blocked_rows
FROM (
    SELECT * FROM (
        SELECT 'product' AS entity, id, row_key, key_value FROM keyed_products
        UNION ALL SELECT 'store', id, row_key, key_value FROM keyed_stores
    )
    QUALIFY key_value IS NULL OR count(*) OVER (PARTITION BY entity, key_value) > 1
) d
