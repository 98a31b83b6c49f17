SELECT c.id AS count_id, s.id AS sale_id, store_key, product_key, c.row_created AS counted_at, s.row_created AS sold_at,
       in_stock, units_sold
FROM stg_inventory c JOIN stg_sales s USING (store_key, product_key)
WHERE in_stock <= 0 AND units_sold > 0 AND s.row_created > c.row_created AND s.row_created <= c.row_created
    + INTERVAL 168 HOUR
