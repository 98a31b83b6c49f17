SELECT store_name, product_name, year, month_no, week, date AS day,
       sum(units_sold * price) AS turnover, sum(units_sold * cost) AS costs
FROM sales_star
GROUP BY ALL
