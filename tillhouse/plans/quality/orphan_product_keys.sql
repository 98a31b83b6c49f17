SELECT product_key, count(*) AS staged_rows, coalesce(sum(units_sold), 0)::BIGINT AS units,
       count(DISTINCT store_key) AS stores,
       min(sale_date) AS first_sale_date,
       (SELECT min(p.row_batch_id) FROM repaired_products p WHERE key_value = product_key) AS arrives_in_batch
FROM checked_sales
WHERE unknown_product
GROUP BY product_key
