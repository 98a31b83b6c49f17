SELECT row_key, kept_id, name, category, round(cost)::DECIMAL(18, 0) AS cost, round(price)::DECIMAL(18, 0) AS price,
       row_batch_id
FROM (
    SELECT *, id AS kept_id FROM dim_product ANTI JOIN latest_products USING (row_key)
    UNION ALL BY NAME SELECT s.*, d.id AS kept_id FROM latest_products s LEFT JOIN dim_product d USING (row_key)
)
