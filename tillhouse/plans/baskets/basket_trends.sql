WITH
baskets AS (
    SELECT store_id, day, receipt, sum(amount) AS amount, sum(units_sold) AS items,
           count(DISTINCT product_id) AS products
    FROM valued_sales GROUP BY ALL
),
months AS (
    SELECT store_id, date_trunc('month', day)::DATE AS month_start, count(*) AS baskets,
           (sum(amount) * 1000000)::HUGEINT AS amount_millionths, sum(items) * 1000000 AS item_millionths,
           median(amount::DECIMAL(38, 6)) AS median_amount, count(*) FILTER (products = 1) AS single_product_baskets
    FROM baskets GROUP BY ALL
)
SELECT store_id, month_start, baskets,
       ((2 * amount_millionths + sign(amount_millionths) * baskets) // (2 * baskets))::DECIMAL(31, 0) * 0.000001
           AS avg_amount,
       median_amount,
       ((2 * item_millionths + sign(item_millionths) * baskets) // (2 * baskets))::DECIMAL(31, 0) * 0.000001
           AS avg_items,
       single_product_baskets
FROM months
