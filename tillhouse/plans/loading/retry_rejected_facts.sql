WITH matches AS (
    SELECT f.*,
           (SELECT list(coalesce(arrival <= f.row_batch_id, true)) FROM final_members
            WHERE kind = 'store' AND key_value = f.store_key) AS stores_in_time,
           (SELECT list(coalesce(arrival <= f.row_batch_id, true)) FROM final_members
            WHERE kind = 'product' AND key_value = f.product_key) AS products_in_time,
           sale_date BETWEEN '2018-01-01' AND '2030-12-31' AND NOT EXISTS (
               SELECT 1 FROM dim_calendar c WHERE c.date = sale_date OR c.date_key::TEXT = strftime(sale_date, '%Y%m%d')
           ) AS day_added
    FROM staged_facts f ANTI JOIN loaded_facts USING (entity, row_key)
    WHERE row_key IS NOT NULL AND complete AND NOT published
)
SELECT entity, row_key, id AS staged_id, row_batch_id,
       concat_ws(',', if(dated, NULL, 'date'), if(list_sum(stores_in_time::INT[]) = 1, NULL, 'store'),
                 if(list_sum(products_in_time::INT[]) = 1, NULL, 'product')) AS earlier_reasons
FROM matches
WHERE (dated OR day_added) AND len(stores_in_time) = 1 AND len(products_in_time) = 1
QUALIFY row_number() OVER (PARTITION BY entity, row_key ORDER BY row_batch_id, id) = 1
