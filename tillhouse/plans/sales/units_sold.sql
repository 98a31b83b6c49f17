SELECT store_name, product_name, year, month_name AS month, week, date AS day,
       sum(units_sold)::BIGINT AS total_units_sold
FROM sales_star
GROUP BY ALL
