WITH
lines AS (
    SELECT *, coalesce(epoch_us(row_created) - lag(epoch_us(row_created)) OVER timeline > 1800000000, false) AS opens
    FROM stg_sales WHERE receipt IS NOT NULL AND store_key IS NOT NULL
    WINDOW timeline AS (PARTITION BY store_key, receipt ORDER BY row_created)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY store_key, receipt ORDER BY row_created) AS basket FROM lines)
SELECT store_key, receipt, min(row_created) AS opened_at, max(row_created) AS last_line_at, count(*) AS lines,
       coalesce(sum(units_sold), 0)::BIGINT AS items, count(DISTINCT product_key) AS products
FROM numbered
GROUP BY store_key, receipt, basket
