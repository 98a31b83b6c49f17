SELECT table_name, column_count, 0::BIGINT AS rows_after_reset, rows_loaded, max_id
FROM (
    SELECT 'stg_product' AS table_name, 8 AS column_count, count(*) AS rows_loaded, max(id) AS max_id FROM stg_product
    UNION ALL SELECT 'stg_store', 7, count(*), max(id) FROM stg_store
    UNION ALL SELECT 'stg_sales', 9, count(*), max(id) FROM stg_sales
    UNION ALL SELECT 'stg_inventory', 7, count(*), max(id) FROM stg_inventory
    UNION ALL SELECT 'dim_product', 9, count(*), max(id) FROM dim_product
    UNION ALL SELECT 'dim_store', 8, count(*), max(id) FROM dim_store
    UNION ALL SELECT 'dim_calendar', 8, count(*), max(date_key) FROM dim_calendar
    UNION ALL SELECT 'fact_sales', 9, count(*), max(id) FROM fact_sales
    UNION ALL SELECT 'fact_inventory', 7, count(*), max(id) FROM fact_inventory
    UNION ALL SELECT 'error_log', 6, count(*), max(id) FROM error_log
)
