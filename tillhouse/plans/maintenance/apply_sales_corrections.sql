SELECT f.id, row_key, f.units_sold AS old_units, s.units_sold AS new_units,
       f.row_batch_id AS old_batch_id, s.row_batch_id AS new_batch_id
FROM fact_sales f
JOIN (
    SELECT * FROM stg_sales WHERE units_sold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY row_batch_id DESC, id DESC) = 1
) s USING (row_key)
WHERE f.units_sold <> s.units_sold
