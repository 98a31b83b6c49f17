WITH findings(ref_table, ref_column, ref_id, ref_row_batch_id, error) AS (
    SELECT 'factSales_stg', 'idProduct', id, row_batch_id, 'Invalid data: idProduct does not exist in dimProduct'
    FROM checked_sales WHERE unknown_product
    UNION ALL
    SELECT 'factSales_stg', 'unitsSold', id, row_batch_id, 'Invalid data: unitsSold is NULL'
    FROM stg_sales WHERE units_sold IS NULL
)
SELECT *, (SELECT coalesce(max(id), 0) FROM error_log) + row_number() OVER (
           ORDER BY left(md5(concat_ws('|', ref_table, ref_column, ref_id, ref_row_batch_id)), 8), ref_column, ref_id
       ) AS id
FROM findings ANTI JOIN error_log USING (ref_table, ref_column, ref_id, ref_row_batch_id)
