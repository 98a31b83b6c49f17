WITH
recent AS (
    SELECT store_id, product_id, sum(units_sold) AS units
    FROM dated_sales WHERE day > (SELECT max(day) FROM dated_sales) - 28 GROUP BY ALL
),
shelves AS (
    SELECT store_id, product_id, greatest(in_stock, 0) AS on_hand, greatest(coalesce(units, 0), 0) AS pace,
           on_hand - 2 * pace AS spare, pace - on_hand AS short
    FROM latest_counts LEFT JOIN recent USING (store_id, product_id)
    WHERE store_id IN (SELECT id FROM dim_store) AND product_id IN (SELECT id FROM dim_product)
),
givers AS (
    SELECT *, sum(spare) OVER (PARTITION BY product_id ORDER BY spare DESC, store_id) AS reach
    FROM shelves WHERE spare > 0
),
takers AS (
    SELECT *, sum(short) OVER (PARTITION BY product_id ORDER BY short DESC, store_id) AS reach
    FROM shelves WHERE short > 0
)
SELECT product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       (least(g.reach, t.reach) - greatest(g.reach - g.spare, t.reach - t.short))::BIGINT AS units
FROM givers g JOIN takers t USING (product_id)
WHERE units > 0
