SELECT s.name AS store_name, p.name AS product_name, year, month_no, week, date AS day,
       sum(units_sold * round(price))::DECIMAL(38, 2) AS turnover,
       sum(units_sold * round(cost))::DECIMAL(38, 2) AS costs
FROM fact_sales JOIN dim_calendar USING (date_key) JOIN dim_store s ON s.id = store_id
JOIN keyed_products p ON key_value = product_id
GROUP BY ALL
