WITH
declared(table_name, business_key, required, lengths) AS (
    VALUES
    ('stg_product', 'row_batch_id,row_key', ['id', 'row_batch_id', 'row_created'],
     MAP {'row_key': 200, 'name': 200, 'category': 50}),
    ('stg_store', 'row_batch_id,row_key', ['id', 'row_batch_id', 'row_created'],
     MAP {'row_key': 200, 'name': 50, 'city': 50, 'location': 50}),
    ('stg_sales', 'row_batch_id,row_key', ['id', 'row_batch_id', 'row_created'], MAP {'row_key': 200, 'receipt': 20}),
    ('stg_inventory', 'row_batch_id,row_key', ['id', 'row_batch_id', 'row_created'], MAP {'row_key': 200}),
    ('dim_product', 'row_key', ['id', 'cost', 'price', 'row_batch_id', 'row_created', 'row_modified'],
     MAP {'row_key': 200, 'name': 200, 'category': 50}),
    ('dim_store', 'row_key', ['id', 'name', 'city', 'location', 'row_batch_id', 'row_created', 'row_modified'],
     MAP {'row_key': 200, 'name': 50, 'city': 50, 'location': 50}),
    ('dim_calendar', 'date', ['date_key'], MAP {'month_name': 20, 'year_month': 7, 'year_week': 7}),
    ('fact_sales', 'row_key',
     ['id', 'date_key', 'receipt', 'store_id', 'product_id', 'units_sold', 'row_batch_id', 'row_created'],
     MAP {'row_key': 200, 'receipt': 20}),
    ('fact_inventory', 'row_key', ['id', 'store_id', 'product_id', 'in_stock', 'row_batch_id', 'row_created'],
     MAP {'row_key': 200}),
    ('error_log', NULL, ['id'], MAP {'ref_table': 20, 'ref_column': 20, 'error': 100})
),
all_rows AS (
    SELECT 'stg_product' AS table_name, concat(row_batch_id, '|' || row_key) AS business, * FROM stg_product
    UNION ALL BY NAME SELECT 'stg_store' AS table_name, concat(row_batch_id, '|' || row_key) AS business, * FROM stg_store
    UNION ALL BY NAME SELECT 'stg_sales' AS table_name, concat(row_batch_id, '|' || row_key) AS business, * FROM stg_sales
    UNION ALL BY NAME
    SELECT 'stg_inventory' AS table_name, concat(row_batch_id, '|' || row_key) AS business, * FROM stg_inventory
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, row_key AS business, * FROM dim_product
    UNION ALL BY NAME SELECT 'dim_store' AS table_name, row_key AS business, * FROM dim_store
    UNION ALL BY NAME SELECT 'dim_calendar' AS table_name, date::TEXT AS business, * FROM dim_calendar
    UNION ALL BY NAME SELECT 'fact_sales' AS table_name, row_key AS business, * FROM fact_sales
    UNION ALL BY NAME SELECT 'fact_inventory' AS table_name, row_key AS business, * FROM fact_inventory
    UNION ALL BY NAME SELECT 'error_log' AS table_name, * FROM error_log
),
cells AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM all_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
checks(table_name, kind, columns, column_name) AS (
    SELECT table_name, 'required', unnest(required), unnest(required) FROM declared
    UNION ALL SELECT table_name, 'max_length', unnest(map_keys(lengths)), unnest(map_keys(lengths)) FROM declared
    UNION ALL SELECT table_name, 'primary_key', required[1], required[1] FROM declared
    UNION ALL SELECT table_name, 'business_key', business_key, 'business' FROM declared WHERE business_key IS NOT NULL
)
SELECT table_name, kind, checks.columns,
       CASE kind WHEN 'required' THEN count(cells.column_name) - count(cell)
                 WHEN 'max_length' THEN count(*) FILTER (length(cell) > lengths[column_name])
                 ELSE count(cells.column_name) - count(DISTINCT [cell]) FILTER (cells.column_name IS NOT NULL) END AS violations
FROM checks JOIN declared USING (table_name) LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, kind, checks.columns
