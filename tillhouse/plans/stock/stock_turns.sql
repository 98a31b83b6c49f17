WITH
counts AS (
    SELECT store_id, product_id, timezone('UTC', row_created)::DATE AS day, greatest(arg_max(in_stock, id), 0) AS stock
    FROM fact_inventory GROUP BY ALL
),
covered AS (
    SELECT store_id, product_id, min(day) + unnest(range((SELECT max(day) FROM counts) - min(day) + 1))::INT AS day
    FROM counts GROUP BY store_id, product_id
),
sold AS (SELECT store_id, product_id, day, sum(units_sold)::BIGINT AS units FROM dated_sales GROUP BY ALL),
totals AS (
    SELECT store_id, category, year(day)::INT AS year, sum(stock * cost::DECIMAL(38, 2)) AS value_days,
           sum(coalesce(units, 0) * price::DECIMAL(38, 2)) AS turnover, sum(coalesce(units, 0) * cost::DECIMAL(38, 2)) AS costs
    FROM covered ASOF JOIN counts USING (store_id, product_id, day) LEFT JOIN sold USING (store_id, product_id, day)
    JOIN dim_product ON dim_product.id = product_id
    GROUP BY ALL
)
SELECT *, if(value_days > 0, 365 * (costs / value_days), NULL) AS turns,
       if(value_days > 0, 365 * ((turnover - costs) / value_days), NULL) AS margin_return
FROM totals
