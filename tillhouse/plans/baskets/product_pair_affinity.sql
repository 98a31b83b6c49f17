SELECT product_a, product_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       together / a.baskets AS confidence_ab, together / b.baskets AS confidence_ba,
       together * (SELECT count(DISTINCT receipt) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM product_pairs
JOIN product_baskets a ON a.product_id = product_a
JOIN product_baskets b ON b.product_id = product_b
WHERE together >= 3
