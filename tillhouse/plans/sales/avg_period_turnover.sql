WITH grains AS (
    SELECT grain, count(DISTINCT [period]) AS periods, sum(units_sold * price) AS total_turnover,
           (total_turnover * 1000000)::HUGEINT AS millionths
    FROM (
        SELECT *, unnest(['year', 'month', 'week', 'day']) AS grain,
               unnest([year::TEXT, year_month, year_week, date::TEXT]) AS period
        FROM sales_star
    )
    GROUP BY grain
)
SELECT grain, periods, total_turnover,
       ((2 * millionths + sign(millionths) * periods) // (2 * periods))::DECIMAL(31, 0) * 0.000001 AS avg_turnover
FROM grains
