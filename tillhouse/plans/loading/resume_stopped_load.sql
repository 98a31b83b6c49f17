SELECT 'fact_' || entity AS table_name, row_batch_id,
       count(*) AS row_count, count(*) AS distinct_ids, count(DISTINCT [row_key]) AS distinct_keys,
       sum(quantity)::BIGINT AS quantity
FROM (
    SELECT entity, row_batch_id, row_key, quantity FROM published_facts
    UNION ALL SELECT entity, row_batch_id, row_key, quantity FROM loaded_facts
)
GROUP BY ALL
