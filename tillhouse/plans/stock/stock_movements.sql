WITH
counts AS (
    SELECT store_id, product_id, (row_created AT TIME ZONE 'UTC')::DATE AS day, arg_max(in_stock, id) AS in_stock
    FROM fact_inventory GROUP BY ALL
),
periods AS (
    SELECT store_id, product_id, day AS to_day, lag(day) OVER timeline AS from_day,
           lag(in_stock) OVER timeline AS opening_stock, in_stock AS closing_stock
    FROM counts WINDOW timeline AS (PARTITION BY store_id, product_id ORDER BY day)
)
SELECT *, sold_units + closing_stock - opening_stock AS net_inflow
FROM (
    SELECT p.*, coalesce(sum(units_sold), 0)::BIGINT AS sold_units
    FROM periods p
    LEFT JOIN dated_sales s ON s.store_id = p.store_id AND s.product_id = p.product_id AND s.day >= from_day
        AND s.day < to_day
    WHERE from_day IS NOT NULL
    GROUP BY ALL
)
