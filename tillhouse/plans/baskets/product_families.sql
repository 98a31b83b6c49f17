WITH RECURSIVE
links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM product_pairs
    JOIN product_baskets a ON a.product_id = product_a
    JOIN product_baskets b ON b.product_id = product_b
    WHERE together >= 3 AND 10 * together >= a.baskets AND 10 * together >= b.baskets
),
reached(product_id, relative) AS (
    SELECT product_id, product_id FROM product_baskets
    UNION SELECT r.product_id, l.neighbour FROM reached r JOIN links l ON l.product_id = r.relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links l WHERE l.product_id = r.product_id) AS links
FROM reached r
GROUP BY product_id
