WITH recent AS (
    SELECT store_id, product_id, sum(units_sold)::BIGINT AS units
    FROM dated_sales WHERE day > (SELECT max(day) FROM dated_sales) - 28 GROUP BY ALL
)
SELECT store_id, product_id, in_stock, coalesce(units, 0) AS units_28d,
       CASE WHEN in_stock IS NULL THEN 'uncounted' WHEN in_stock <= 0 THEN 'out' WHEN units_28d <= 0 THEN 'idle'
            WHEN in_stock < units_28d THEN 'low' ELSE 'ok' END AS status,
       CASE WHEN status IN ('low', 'ok') THEN 28 * in_stock::BIGINT / units END AS cover_days
FROM latest_counts FULL JOIN recent USING (store_id, product_id)
