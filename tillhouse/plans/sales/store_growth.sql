WITH months AS (
    SELECT store_id, date_trunc('month', day)::DATE AS month_start, sum(amount) AS turnover FROM valued_sales
    GROUP BY ALL
)
SELECT m.*, p.turnover AS previous_month, y.turnover AS previous_year,
       CASE WHEN y.turnover > 0 THEN (m.turnover - y.turnover)::DOUBLE / y.turnover::DOUBLE END AS growth,
       sum(m.turnover) OVER (PARTITION BY m.store_id, year(m.month_start) ORDER BY m.month_start) AS year_to_date
FROM months m
LEFT JOIN months p ON p.store_id = m.store_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.store_id = m.store_id AND y.month_start = m.month_start - INTERVAL 12 MONTH
