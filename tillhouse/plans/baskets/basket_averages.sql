-- Amounts are in millionths, so that integer division can round half away from zero.
WITH baskets AS (
    SELECT (sum(units_sold * price) * 1000000)::HUGEINT AS amount, sum(units_sold) AS items,
           (2 * amount + sign(amount) * abs(items)) // (2 * nullif(items, 0)) AS per_item
    FROM fact_sales JOIN dim_product p ON p.id = product_id
    GROUP BY receipt
)
SELECT ((2 * sum(amount) + sign(sum(amount)) * count(*)) // (2 * count(*)))::DECIMAL(31, 0) * 0.000001 AS avg_turnover,
       ((2 * sum(per_item) + sign(sum(per_item)) * count(per_item)) // (2 * count(per_item)))::DECIMAL(31, 0) * 0.000001
           AS avg_price_per_item,
       (sum(items) // count(*))::BIGINT AS avg_items_per_basket
FROM baskets
