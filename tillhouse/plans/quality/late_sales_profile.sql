SELECT store_key, count(*) AS staged_rows, count(*) FILTER (days > 1) AS late_rows,
       count(*) FILTER (days < 0) AS future_rows,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS median_lag,
       list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag, max(days) AS max_lag
FROM (
    SELECT store_key, ((row_created AT TIME ZONE 'UTC')::DATE - sale_date)::INT AS days FROM stg_sales
    WHERE sale_date IS NOT NULL
)
GROUP BY store_key
