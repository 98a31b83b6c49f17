WITH
sent AS (
    SELECT 'product' AS entity, l.row_key, unnest([1, 2, 3, 4]) AS place,
           unnest(['name', 'category', 'cost', 'price']) AS attribute,
           unnest([l.name, l.category, l.cost::TEXT, l.price::TEXT]) AS new_value,
           unnest([s.name, s.category, s.cost::TEXT, s.price::TEXT]) AS sent_value
    FROM latest_products l JOIN stg_product s USING (id)
    UNION ALL
    SELECT 'store', l.row_key, unnest([1, 2, 3]), unnest(['name', 'city', 'location']),
           unnest([l.name, l.city, l.location]), unnest([s.name, s.city, s.location])
    FROM latest_stores l JOIN stg_store s USING (id)
),
held AS (
    SELECT 'product' AS entity, row_key, id, unnest([1, 2, 3, 4]) AS place,
           unnest([name, category, cost::TEXT, price::TEXT]) AS old_value
    FROM (SELECT DISTINCT ON (row_key) * FROM dim_product ORDER BY row_batch_id DESC, id DESC)
    UNION ALL
    SELECT 'store', row_key, id, unnest([1, 2, 3]), unnest([name, city, location])
    FROM (SELECT DISTINCT ON (row_key) * FROM dim_store ORDER BY row_batch_id DESC, id DESC)
),
compared AS (
    SELECT *, id IS NOT NULL AND attribute IS NOT NULL AND new_value IS DISTINCT FROM old_value AS differs
    FROM sent FULL JOIN held USING (entity, row_key, place)
    WHERE row_key IS NOT NULL
)
SELECT entity, row_key,
       CASE WHEN count(id) = 0 THEN 'insert' WHEN count(attribute) = 0 THEN 'untouched'
            WHEN bool_or(differs) THEN 'update' ELSE 'same' END AS action,
       string_agg(attribute, ',' ORDER BY place) FILTER (differs) AS changed_columns,
       bool_or(differs AND new_value IS DISTINCT FROM sent_value) AS loses_value
FROM compared
GROUP BY entity, row_key
