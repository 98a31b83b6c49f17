SELECT receipt, sum(units_sold * price) AS basket_turnover, sum(units_sold)::BIGINT AS total_items,
       count(DISTINCT product_id) AS unique_products_in_basket
FROM fact_sales JOIN dim_product p ON p.id = product_id
GROUP BY ALL
