WITH findings(ref_table, ref_column, ref_id, ref_row_batch_id) AS (
    SELECT 'dimProduct_stg', 'cost', id, row_batch_id FROM stg_product WHERE coalesce(cost, -1) < 0
    UNION ALL SELECT 'dimProduct_stg', 'price', id, row_batch_id FROM stg_product WHERE coalesce(price, -1) < 0
    UNION ALL SELECT 'dimProduct_stg', 'name', id, row_batch_id FROM stg_product WHERE name IS NULL
    UNION ALL SELECT 'dimProduct_stg', 'category', id, row_batch_id FROM stg_product WHERE category IS NULL
    UNION ALL SELECT 'dimStores_stg', 'name', id, row_batch_id FROM stg_store WHERE name IS NULL
    UNION ALL SELECT 'dimStores_stg', 'city', id, row_batch_id FROM stg_store WHERE city IS NULL
    UNION ALL SELECT 'dimStores_stg', 'location', id, row_batch_id FROM stg_store WHERE location IS NULL
)
SELECT *, 'Invalid data: ' || ref_column || if(ref_column IN ('cost', 'price'), ' is negative or NULL', ' is NULL')
           AS error,
       (SELECT coalesce(max(id), 0) FROM error_log) + row_number() OVER (
           ORDER BY left(md5(concat_ws('|', ref_table, ref_column, ref_id, ref_row_batch_id)), 8),
                    ref_table, ref_column, ref_id
       ) AS id
FROM findings ANTI JOIN error_log USING (ref_table, ref_column, ref_id, ref_row_batch_id)
