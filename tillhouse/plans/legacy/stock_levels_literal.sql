SELECT s.name AS store_name, p.name AS product_name, sum(in_stock)::BIGINT AS total_stock
FROM fact_inventory JOIN dim_store s ON s.id = store_id JOIN keyed_products p ON key_value = product_id
GROUP BY ALL
