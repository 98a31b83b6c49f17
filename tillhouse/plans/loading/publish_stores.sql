SELECT row_key, id, id AS kept_id, name, city, location, row_batch_id, row_created, row_modified
FROM dim_store ANTI JOIN latest_stores USING (row_key)
UNION ALL
SELECT row_key, d.id, d.id, s.name, s.city, s.location, s.row_batch_id, d.row_created,
       TIMESTAMPTZ '2024-01-01 00:00:00+00'
FROM dim_store d JOIN latest_stores s USING (row_key)
UNION ALL
SELECT row_key,
       (SELECT coalesce(max(id), 0) FROM dim_store) + row_number() OVER (ORDER BY left(md5(row_key), 8), row_key),
       NULL, name, city, location, row_batch_id, TIMESTAMPTZ '2024-01-01 00:00:00+00',
       TIMESTAMPTZ '2024-01-01 00:00:00+00'
FROM latest_stores ANTI JOIN dim_store USING (row_key)
