SELECT store_id, category, s.name AS store_name, count(*) AS products, count(*) FILTER (in_stock <= 0) AS out_of_stock,
       sum(greatest(in_stock, 0))::BIGINT AS units,
       sum(greatest(in_stock, 0) * cost) AS cost_value, sum(greatest(in_stock, 0) * price) AS retail_value
FROM latest_counts JOIN dim_store s ON s.id = store_id JOIN dim_product p ON p.id = product_id
GROUP BY ALL
