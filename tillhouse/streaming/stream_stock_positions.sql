SELECT store_key, product_key, in_stock, row_created AS counted_at, lag(in_stock) OVER timeline AS previous_stock,
       row_number() OVER timeline AS counts, coalesce(in_stock <= 0 AND previous_stock > 0, false) AS ran_out
FROM stg_inventory
WHERE store_key IS NOT NULL AND product_key IS NOT NULL AND in_stock IS NOT NULL
WINDOW timeline AS (PARTITION BY store_key, product_key ORDER BY row_created, id)
QUALIFY lead(id) OVER timeline IS NULL
