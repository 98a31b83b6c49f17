SELECT s.id AS staged_id, row_key, s.row_batch_id, s.cost, s.price, d.price AS published_price,
       concat_ws(',', if(d.price > 0 AND s.price >= 10 * d.price, 'jump', NULL),
                 if(10 * s.price <= d.price, 'drop', NULL),
                 if(s.cost > 0 AND s.price >= 10 * s.cost, 'markup', NULL),
                 if(s.price < s.cost, 'below_cost', NULL)) AS reasons,
       (SELECT coalesce(sum(units_sold * (s.price - d.price)), 0) FROM fact_sales WHERE product_id = d.id)
           AS restated_turnover
FROM stg_product s LEFT JOIN dim_product d USING (row_key)
WHERE row_key IS NOT NULL AND s.price > 0 AND reasons <> ''
