WITH
staged AS (
    SELECT 'product' AS entity, row_key, row_batch_id FROM stg_product
    UNION ALL SELECT 'store', row_key, row_batch_id FROM stg_store
    UNION ALL SELECT entity, row_key, row_batch_id FROM staged_facts
),
final_rows AS (
    SELECT kind AS entity, row_key, arrival FROM final_members
    UNION ALL SELECT entity, row_key, NULL FROM published_facts
    UNION ALL SELECT entity, row_key, row_batch_id FROM loaded_facts
),
outcomes AS (
    SELECT s.entity, s.row_batch_id,
           CASE WHEN f.row_key IS NULL OR f.arrival > s.row_batch_id THEN 'rejected'
                WHEN f.arrival = s.row_batch_id THEN 'inserted'
                ELSE 'matched' END AS outcome
    FROM staged s LEFT JOIN final_rows f ON f.entity = s.entity AND f.row_key = s.row_key
)
SELECT entity, row_batch_id, count(*) AS staged,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'matched') AS matched,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       (SELECT count(*) FROM final_rows f
        WHERE f.entity = o.entity AND coalesce(f.arrival <= o.row_batch_id, true)) AS table_rows
FROM outcomes o
GROUP BY entity, row_batch_id
