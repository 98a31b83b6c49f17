SELECT year, product_id, count(*) AS lines, (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_lines
FROM fact_sales JOIN dim_calendar USING (date_key)
WHERE units_sold > 0 AND year IS NOT NULL
GROUP BY year, product_id
QUALIFY 500 * lines >= year_lines
