SELECT 'fact_' || entity AS table_name, store_id,
       count(*) FILTER (undone) AS rows_removed, coalesce(sum(quantity) FILTER (undone), 0)::BIGINT AS quantity_removed,
       count(*) FILTER (NOT undone) AS rows_left,
       coalesce(sum(quantity) FILTER (NOT undone), 0)::BIGINT AS quantity_left
FROM (SELECT *, row_batch_id = max(row_batch_id) OVER () AS undone FROM published_facts)
GROUP BY ALL
