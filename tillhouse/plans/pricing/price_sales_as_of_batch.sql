SELECT id AS staged_id, product_key, row_batch_id,
       CASE WHEN staged IS NOT NULL THEN 'staged' WHEN published IS NOT NULL THEN 'published' ELSE 'none' END
           AS price_source,
       coalesce(staged, published) AS price, (units_sold * price)::DECIMAL(38, 2) AS turnover
FROM (
    SELECT *,
           (SELECT arg_max(p.price, [p.row_batch_id, p.id]) FROM repaired_products p
            WHERE p.key_value = s.product_key AND p.row_batch_id <= s.row_batch_id) AS staged,
           (SELECT arg_max(p.price, p.id) FROM keyed_products p WHERE p.key_value = s.product_key) AS published
    FROM stg_sales s
)
