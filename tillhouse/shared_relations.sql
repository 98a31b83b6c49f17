-- Relations that several of the jobs' statements build on.
WITH
keyed_products AS (
    SELECT *, CASE WHEN regexp_full_match(row_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(row_key) AS BIGINT) END
               AS key_value
    FROM dim_product
),
keyed_stores AS (
    SELECT *, CASE WHEN regexp_full_match(row_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(row_key) AS BIGINT) END
               AS key_value
    FROM dim_store
),
repaired_products AS (
    SELECT id, row_key, coalesce(name, 'n/a') AS name, coalesce(category, 'n/a') AS category,
           greatest(coalesce(cost, 0), 0) AS cost, greatest(coalesce(price, 0), 0) AS price, row_batch_id, row_created,
           CASE WHEN regexp_full_match(row_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(row_key) AS BIGINT) END
               AS key_value
    FROM stg_product
),
repaired_stores AS (
    SELECT id, row_key, coalesce(name, 'n/a') AS name, coalesce(city, 'n/a') AS city,
           coalesce(location, 'n/a') AS location, row_batch_id,
           CASE WHEN regexp_full_match(row_key, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(row_key) AS BIGINT) END
               AS key_value
    FROM stg_store
),
latest_products AS (
    SELECT * FROM repaired_products WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY row_batch_id DESC, id DESC) = 1
),
latest_stores AS (
    SELECT * FROM repaired_stores WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY row_batch_id DESC, id DESC) = 1
),
-- Every product and store after all batches, with the batch that brought it; null if it was published before.
final_members AS (
    SELECT 'product' AS kind, row_key, key_value, NULL AS arrival FROM keyed_products
    UNION ALL SELECT 'store', row_key, key_value, NULL FROM keyed_stores
    UNION ALL SELECT 'product', row_key, key_value, min(row_batch_id)
    FROM repaired_products ANTI JOIN dim_product USING (row_key) WHERE row_key IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'store', row_key, key_value, min(row_batch_id)
    FROM repaired_stores ANTI JOIN dim_store USING (row_key) WHERE row_key IS NOT NULL GROUP BY ALL
),
published_facts AS (
    SELECT 'sales' AS entity, id, row_key, store_id, product_id, units_sold AS quantity, row_batch_id FROM fact_sales
    UNION ALL SELECT 'inventory', id, row_key, store_id, product_id, in_stock, row_batch_id FROM fact_inventory
),
-- Staged sales and stock counts against the published dimensions.
staged_facts AS (
    SELECT f.*, d.date_key, s.store_id, p.product_id,
           f.entity = 'inventory' OR d.date_key IS NOT NULL AS dated,
           f.quantity IS NOT NULL AND (f.entity = 'inventory' OR f.receipt IS NOT NULL) AS complete,
           f.row_key IS NOT NULL AND dated AND complete AND s.store_id IS NOT NULL AND p.product_id IS NOT NULL
               AS loadable,
           EXISTS (SELECT 1 FROM published_facts o WHERE o.entity = f.entity AND o.row_key = f.row_key) AS published
    FROM (
        SELECT 'sales' AS entity, *, units_sold AS quantity FROM stg_sales
        UNION ALL BY NAME SELECT 'inventory' AS entity, *, in_stock AS quantity FROM stg_inventory
    ) f
    LEFT JOIN (SELECT date, min(date_key) AS date_key FROM dim_calendar GROUP BY ALL HAVING count(*) = 1) d
        ON d.date = f.sale_date
    LEFT JOIN (SELECT key_value, min(id) AS store_id FROM keyed_stores GROUP BY ALL HAVING count(*) = 1) s
        ON s.key_value = f.store_key
    LEFT JOIN (SELECT key_value, min(id) AS product_id FROM keyed_products GROUP BY ALL HAVING count(*) = 1) p
        ON p.key_value = f.product_key
),
new_facts AS (
    SELECT * FROM staged_facts WHERE loadable AND NOT published
    QUALIFY row_number() OVER (PARTITION BY entity, row_key ORDER BY row_batch_id, id) = 1
),
-- The facts that a whole load inserts, each seeing the dimensions as its own batch leaves them.
loaded_facts AS (
    SELECT * FROM staged_facts f
    WHERE row_key IS NOT NULL AND dated AND complete AND NOT published
      AND 1 = (SELECT count(*) FROM final_members
               WHERE kind = 'store' AND key_value = f.store_key AND coalesce(arrival <= f.row_batch_id, true))
      AND 1 = (SELECT count(*) FROM final_members
               WHERE kind = 'product' AND key_value = f.product_key AND coalesce(arrival <= f.row_batch_id, true))
    QUALIFY row_number() OVER (PARTITION BY entity, row_key ORDER BY row_batch_id, id) = 1
),
checked_sales AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM keyed_products WHERE key_value = product_key) AS unknown_product FROM stg_sales
),
sales_star AS (
    SELECT f.*, s.name AS store_name, s.city, s.location, p.name AS product_name, p.category, p.cost, p.price,
           c.* EXCLUDE (date_key)
    FROM fact_sales f
    JOIN dim_store s ON s.id = f.store_id
    JOIN dim_product p ON p.id = f.product_id
    JOIN dim_calendar c ON c.date_key = f.date_key
),
dated_sales AS (
    SELECT f.*, c.date AS day FROM fact_sales f JOIN dim_calendar c USING (date_key) WHERE c.date IS NOT NULL
),
valued_sales AS (
    SELECT f.*, p.name AS product_name, p.category, p.price, f.units_sold * p.price::DECIMAL(30, 2) AS amount
    FROM dated_sales f JOIN dim_product p ON p.id = f.product_id
),
latest_counts AS (
    SELECT * FROM fact_inventory
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY row_batch_id DESC, id DESC) = 1
),
basket_items AS (
    SELECT DISTINCT receipt, product_id FROM fact_sales WHERE units_sold > 0
),
product_baskets AS (
    SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY ALL
),
product_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM basket_items a JOIN basket_items b ON a.receipt = b.receipt AND a.product_id < b.product_id
    GROUP BY ALL
)
