SELECT row_batch_id, count(*) AS rows_removed, sum(units_sold)::BIGINT AS units_removed
FROM (
    SELECT * FROM fact_sales
    QUALIFY row_batch_id > min(row_batch_id) OVER (PARTITION BY date_key, receipt, store_id, product_id, units_sold)
)
GROUP BY ALL
