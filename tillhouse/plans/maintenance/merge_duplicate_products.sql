WITH RECURSIVE
products AS (
    SELECT *, trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS plain
    FROM keyed_products
),
links(one, other) AS (
    SELECT a.id, b.id FROM products a JOIN products b USING (key_value)
    UNION SELECT a.id, b.id FROM products a JOIN products b USING (category, plain) WHERE plain NOT IN ('', 'n/a')
),
reached(product_id, relative) AS (
    SELECT * FROM links
    UNION SELECT product_id, other FROM reached JOIN links ON one = relative
),
members AS (
    SELECT product_id, min(relative) AS survivor_id, count(*) AS group_size FROM reached
    GROUP BY ALL HAVING count(*) > 1
)
SELECT *,
       (SELECT count(*) FROM fact_sales f WHERE f.product_id = m.product_id AND f.product_id <> survivor_id)
           AS sales_moved,
       (SELECT count(*) FROM fact_inventory f WHERE f.product_id = m.product_id AND f.product_id <> survivor_id)
           AS counts_moved
FROM members m
