WITH
products AS (
    SELECT p.id AS product_id, coalesce(sum(units_sold * price), 0) AS turnover
    FROM dim_product p LEFT JOIN fact_sales f ON f.product_id = p.id GROUP BY p.id
),
ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(turnover) OVER best_first AS cumulative,
           sum(turnover) OVER () AS total
    FROM products WHERE turnover > 0
    WINDOW best_first AS (ORDER BY turnover DESC, product_id)
)
SELECT product_id, turnover, position, cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (cumulative - turnover) < 80 * total THEN 'A'
            WHEN 100 * (cumulative - turnover) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
UNION ALL SELECT product_id, turnover, NULL, NULL, 'C' FROM products WHERE turnover <= 0
