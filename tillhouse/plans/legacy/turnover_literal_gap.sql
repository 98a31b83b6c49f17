WITH sales AS (
    SELECT product_id, year, units_sold FROM fact_sales JOIN dim_calendar USING (date_key)
    JOIN dim_store s ON s.id = store_id
)
SELECT product_name, year, sum(intended) AS turnover, sum(literal)::DECIMAL(38, 2) AS literal_turnover,
       sum(literal - intended) AS gap
FROM (
    SELECT name AS product_name, year, units_sold * price AS intended, 0 AS literal FROM sales
    JOIN dim_product ON id = product_id
    UNION ALL SELECT name, year, 0, units_sold * round(price) FROM sales JOIN keyed_products ON key_value = product_id
)
GROUP BY ALL
