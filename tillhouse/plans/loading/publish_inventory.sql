SELECT row_key,
       (SELECT coalesce(max(id), 0) FROM fact_inventory) + row_number() OVER (ORDER BY left(md5(row_key), 8), row_key)
           AS id,
       store_id, product_id, in_stock, row_batch_id, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS row_created
FROM new_facts
WHERE entity = 'inventory'
