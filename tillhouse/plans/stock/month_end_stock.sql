WITH
counts AS (
    SELECT f.*, cost, date_trunc('month', f.row_created AT TIME ZONE 'UTC')::TIMESTAMP AS counted_in
    FROM fact_inventory f JOIN dim_product p ON p.id = product_id
),
months AS (SELECT unnest(generate_series(min(counted_in), max(counted_in), INTERVAL 1 MONTH)) AS month FROM counts),
carried AS (
    SELECT * FROM counts JOIN months ON counted_in <= month
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, month ORDER BY row_created DESC, id DESC) = 1
)
SELECT store_id, last_day(month) AS month_end, count(*) AS products, sum(in_stock)::BIGINT AS units,
       sum(in_stock * cost) AS cost_value, count(*) FILTER (counted_in < month) AS carried_forward
FROM carried
GROUP BY ALL
