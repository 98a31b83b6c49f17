WITH booked AS (
    SELECT s.store_id, s.product_id, units_sold, p.price, p.cost, timezone('UTC', s.row_created)::DATE AS published,
           published > last_day(c.date) + 7 AS late,
           date_trunc('month', if(late, published - 7, c.date))::DATE AS period_start
    FROM fact_sales s JOIN dim_calendar c USING (date_key) JOIN dim_product p ON p.id = s.product_id
    WHERE c.date IS NOT NULL AND s.store_id IN (SELECT id FROM dim_store)
)
SELECT period_start, store_id, product_id, sum(units_sold)::BIGINT AS units,
       sum(units_sold * price::DECIMAL(38, 2)) AS turnover, sum(units_sold * cost::DECIMAL(38, 2)) AS costs,
       sum(if(late, units_sold, 0))::BIGINT AS late_units,
       sum(if(late, units_sold, 0) * price::DECIMAL(38, 2)) AS late_turnover
FROM booked
WHERE last_day(period_start) + 7 < (SELECT timezone('UTC', max(row_created))::DATE FROM fact_sales)
GROUP BY ALL
