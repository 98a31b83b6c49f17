SELECT store_key, sale_date, count(*) AS lines, sum(units_sold)::BIGINT AS units,
       sum(units_sold * price) AS turnover, sum(units_sold * cost) AS costs
FROM (
    SELECT f.*, p.cost, p.price
    FROM staged_facts f JOIN dim_product p ON p.id = f.product_id
    WHERE f.row_key IS NOT NULL AND sale_date IS NOT NULL AND store_key IS NOT NULL AND units_sold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.row_key ORDER BY f.row_batch_id, f.id) = 1
)
GROUP BY ALL
