WITH
sold AS (
    SELECT product_id, date_trunc('week', day)::TIMESTAMP AS week, sum(units_sold) AS units FROM dated_sales
    GROUP BY ALL
),
weeks AS (
    SELECT product_id, unnest(generate_series(min(week), (SELECT max(week) FROM sold), INTERVAL 7 DAY)) AS week
    FROM sold GROUP BY product_id
)
SELECT product_id, min(week)::DATE AS first_week, count(*)::INT AS weeks,
       list_reduce(list(greatest(coalesce(units, 0), 0)::DOUBLE ORDER BY week),
                   lambda so_far, demand: 0.2 * demand + 0.8 * so_far) AS level
FROM weeks LEFT JOIN sold USING (product_id, week)
GROUP BY product_id
