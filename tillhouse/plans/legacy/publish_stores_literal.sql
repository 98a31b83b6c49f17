SELECT row_key, id AS kept_id, name, city, location, row_batch_id FROM dim_store ANTI JOIN latest_stores USING (row_key)
UNION ALL
SELECT row_key, d.id, s.location, s.location, s.location, s.row_batch_id FROM latest_stores s
LEFT JOIN dim_store d USING (row_key)
