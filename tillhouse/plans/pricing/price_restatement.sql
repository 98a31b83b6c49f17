SELECT p.category, year_month, sum(units_sold * p.price) AS turnover_before,
       sum(units_sold * coalesce(s.price, p.price)) AS turnover_after, turnover_after - turnover_before AS difference,
       count(*) FILTER (s.price <> p.price) AS repriced_lines
FROM fact_sales
JOIN dim_calendar USING (date_key)
JOIN dim_product p ON p.id = product_id
LEFT JOIN latest_products s ON s.row_key = p.row_key
GROUP BY p.category, year_month
