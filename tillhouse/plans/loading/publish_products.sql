SELECT row_key, id, id AS kept_id, name, category, cost, price, row_batch_id, row_created, row_modified
FROM dim_product ANTI JOIN latest_products USING (row_key)
UNION ALL
SELECT row_key, d.id, d.id, s.name, s.category, s.cost, s.price, s.row_batch_id,
       d.row_created, TIMESTAMPTZ '2024-01-01 00:00:00+00'
FROM dim_product d JOIN latest_products s USING (row_key)
UNION ALL
SELECT row_key,
       (SELECT coalesce(max(id), 0) FROM dim_product) + row_number() OVER (ORDER BY left(md5(row_key), 8), row_key),
       NULL, name, category, cost, price, row_batch_id,
       TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00'
FROM latest_products ANTI JOIN dim_product USING (row_key)
