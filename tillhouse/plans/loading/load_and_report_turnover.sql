WITH
products AS (
    SELECT id, key_value, name, cost, price FROM keyed_products ANTI JOIN latest_products USING (row_key)
    UNION ALL SELECT d.id, s.key_value, s.name, s.cost, s.price FROM latest_products s
    LEFT JOIN dim_product d USING (row_key)
),
stores AS (
    SELECT id, key_value, name FROM keyed_stores ANTI JOIN latest_stores USING (row_key)
    UNION ALL SELECT d.id, s.key_value, s.name FROM latest_stores s LEFT JOIN dim_store d USING (row_key)
),
sales AS (
    SELECT s.name AS store_name, p.name AS product_name, f.date_key, f.units_sold, p.cost, p.price
    FROM fact_sales f JOIN stores s ON s.id = f.store_id JOIN products p ON p.id = f.product_id
    UNION ALL
    SELECT s.name, p.name, f.date_key, f.units_sold, p.cost, p.price
    FROM staged_facts f
    JOIN (SELECT * FROM stores QUALIFY count(*) OVER (PARTITION BY key_value) = 1) s ON s.key_value = f.store_key
    JOIN (SELECT * FROM products QUALIFY count(*) OVER (PARTITION BY key_value) = 1) p ON p.key_value = f.product_key
    WHERE entity = 'sales' AND row_key IS NOT NULL AND dated AND complete AND NOT published
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY row_batch_id, f.id) = 1
)
SELECT store_name, product_name, year_month, sum(units_sold)::BIGINT AS units,
       sum(units_sold * price) AS turnover, sum(units_sold * cost) AS costs
FROM sales JOIN dim_calendar USING (date_key)
GROUP BY ALL
