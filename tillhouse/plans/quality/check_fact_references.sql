SELECT 'fact_' || entity AS table_name, column_name, missing_value, count(*) AS fact_rows,
       sum(quantity)::BIGINT AS quantity,
       min(row_batch_id) AS first_batch_id, max(row_batch_id) AS last_batch_id
FROM (
    SELECT entity, 'store_id' AS column_name, store_id AS missing_value, quantity, row_batch_id
    FROM published_facts WHERE store_id NOT IN (SELECT id FROM dim_store)
    UNION ALL SELECT entity, 'product_id', product_id, quantity, row_batch_id
    FROM published_facts WHERE product_id NOT IN (SELECT id FROM dim_product)
    UNION ALL SELECT 'sales', 'date_key', date_key, units_sold, row_batch_id
    FROM fact_sales WHERE date_key NOT IN (SELECT date_key FROM dim_calendar)
)
GROUP BY ALL
