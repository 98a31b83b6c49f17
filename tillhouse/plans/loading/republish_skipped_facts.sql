SELECT entity, row_key, id AS staged_id, row_batch_id,
       CASE WHEN store_id IS NOT NULL THEN 'product' WHEN product_id IS NOT NULL THEN 'store' ELSE 'both' END
           AS waited_for
FROM staged_facts f ANTI JOIN new_facts USING (entity, row_key)
WHERE row_key IS NOT NULL AND dated AND complete AND NOT published
  AND 1 = (SELECT count(*) FROM final_members WHERE kind = 'store' AND key_value = f.store_key)
  AND 1 = (SELECT count(*) FROM final_members WHERE kind = 'product' AND key_value = f.product_key)
QUALIFY row_number() OVER (PARTITION BY entity, row_key ORDER BY row_batch_id, id) = 1
