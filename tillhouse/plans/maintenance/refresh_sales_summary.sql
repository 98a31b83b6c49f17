SELECT year_month, store_id, product_id, count(*) AS lines, sum(units_sold)::BIGINT AS units,
       max(row_batch_id) AS last_batch_id,
       CASE WHEN bool_and(newest) THEN 'new' WHEN bool_or(newest) THEN 'updated' ELSE 'kept' END AS change
FROM (SELECT *, row_batch_id = max(row_batch_id) OVER () AS newest FROM fact_sales) JOIN dim_calendar USING (date_key)
WHERE year_month IS NOT NULL
GROUP BY ALL
