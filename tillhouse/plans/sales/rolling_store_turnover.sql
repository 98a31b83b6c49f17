WITH
sold AS (SELECT store_id, day, sum(amount) AS amount FROM valued_sales GROUP BY ALL),
days AS (
    SELECT store_id, unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
    FROM sold GROUP BY store_id
)
SELECT store_id, day, coalesce(amount, 0) AS turnover,
       coalesce(sum(amount) OVER (timeline ROWS 6 PRECEDING), 0) AS turnover_7d,
       coalesce(sum(amount) OVER (timeline ROWS 27 PRECEDING), 0) AS turnover_28d,
       (count(amount) OVER (timeline ROWS 27 PRECEDING))::INT AS selling_days_28d
FROM days LEFT JOIN sold USING (store_id, day)
WINDOW timeline AS (PARTITION BY store_id ORDER BY day)
