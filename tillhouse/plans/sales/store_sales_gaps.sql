WITH
stores AS (SELECT store_id, min(day) AS first_day, max(day) AS last_day FROM dated_sales GROUP BY ALL),
days AS (
    SELECT store_id, last_day,
           unnest(generate_series(first_day::TIMESTAMP, (SELECT max(day) FROM dated_sales)::TIMESTAMP,
               INTERVAL 1 DAY))::DATE AS day
    FROM stores
),
silent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY store_id ORDER BY day))::INT AS run
    FROM days ANTI JOIN dated_sales USING (store_id, day)
)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS days, max(day) > last_day AS still_silent
FROM silent
GROUP BY store_id, last_day, run
HAVING count(*) >= 3
