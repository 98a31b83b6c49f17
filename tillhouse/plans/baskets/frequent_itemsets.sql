WITH RECURSIVE
sizes AS (SELECT count(DISTINCT receipt) AS n FROM basket_items),
occurrences(receipt, members) AS (
    SELECT receipt, [product_id] FROM basket_items
    UNION ALL
    SELECT o.receipt, list_append(o.members, i.product_id)
    FROM occurrences o JOIN basket_items i ON i.receipt = o.receipt AND i.product_id > o.members[-1]
    WHERE len(o.members) < 4
    QUALIFY count(*) OVER (PARTITION BY o.members, i.product_id) >= greatest(5, (SELECT n / 50000 FROM sizes))
)
SELECT array_to_string(members, ',') AS items, len(members)::INT AS item_count, count(*) AS baskets,
       count(*) / (SELECT n FROM sizes) AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members
