SELECT grain, period, store_name, product_name, sum(units_sold)::BIGINT AS units,
       sum(units_sold * price) AS turnover, sum(units_sold * cost) AS costs
FROM (
    SELECT *, unnest(['year', 'month', 'week', 'day']) AS grain,
           unnest([year::TEXT, year_month, year_week, date::TEXT]) AS period
    FROM sales_star
)
GROUP BY ALL
