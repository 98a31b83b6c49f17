SELECT s.name AS store_name, p.name AS product_name, year, month_name AS month, week, date AS day,
       sum(units_sold)::BIGINT AS total_units_sold
FROM fact_sales JOIN dim_calendar USING (date_key) JOIN dim_store s ON s.id = store_id
JOIN keyed_products p ON key_value = product_id
GROUP BY ALL
