SELECT id AS sale_id, receipt, units_sold, date AS day, nullif(year_month, '') AS year_month,
       store_name, city, location, product_name, category,
       (units_sold * price)::DECIMAL(38, 2) AS turnover,
       (units_sold * cost)::DECIMAL(38, 2) AS costs
FROM sales_star
