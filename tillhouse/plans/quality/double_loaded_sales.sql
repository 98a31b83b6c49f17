SELECT id, row_key, row_batch_id, units_sold,
       first_value(id) OVER content AS original_id, first_value(row_batch_id) OVER content AS original_batch_id
FROM fact_sales
WINDOW content AS (PARTITION BY date_key, receipt, store_id, product_id, units_sold ORDER BY row_batch_id, id)
QUALIFY row_batch_id > original_batch_id
