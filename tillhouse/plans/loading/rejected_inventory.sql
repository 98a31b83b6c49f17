SELECT id AS staged_id, row_key, row_batch_id,
       concat_ws(',', if(row_key IS NULL, 'row_key', NULL), if(store_id IS NULL, 'store', NULL),
                 if(product_id IS NULL, 'product', NULL), if(in_stock IS NULL, 'stock', NULL)) AS reasons
FROM staged_facts f
WHERE entity = 'inventory' AND NOT loadable AND NOT published AND NOT EXISTS (
    SELECT 1 FROM new_facts n WHERE n.entity = f.entity AND n.row_key = f.row_key AND n.row_batch_id < f.row_batch_id
)
