WITH last_sales AS (
    SELECT store_id, product_id, max(day) AS last_sale_day, (max(max(day)) OVER () - max(day))::INT AS idle_days
    FROM dated_sales WHERE units_sold > 0 GROUP BY store_id, product_id
)
SELECT store_id, product_id, in_stock, last_sale_day, idle_days, (in_stock * cost)::DECIMAL(38, 2) AS cost_value
FROM latest_counts LEFT JOIN last_sales USING (store_id, product_id) LEFT JOIN dim_product p ON p.id = product_id
WHERE in_stock > 0 AND coalesce(idle_days >= 90, true)
