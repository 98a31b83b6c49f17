SELECT 'product' AS entity, product_id AS id, min(row_batch_id) AS row_batch_id, count(*) AS fact_rows
FROM published_facts WHERE product_id NOT IN (SELECT id FROM dim_product) GROUP BY product_id
UNION ALL
SELECT 'store', store_id, min(row_batch_id), count(*)
FROM published_facts WHERE store_id NOT IN (SELECT id FROM dim_store) GROUP BY store_id
