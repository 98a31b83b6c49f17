WITH
sold AS (
    SELECT product_id, 12 * year(day) + month(day) AS month, sum(units_sold) AS units FROM dated_sales
    GROUP BY ALL
),
months AS (
    SELECT product_id, min(month) AS first_month,
           unnest(generate_series(min(month), (SELECT max(month) FROM sold))) AS month
    FROM sold GROUP BY product_id
),
points AS (
    SELECT product_id, month - first_month AS x, coalesce(units, 0) AS y FROM months
    LEFT JOIN sold USING (product_id, month)
),
moments AS (
    SELECT product_id, count(*) AS n, n * sum(x * y) - sum(x) * sum(y) AS xy, n * sum(x * x) - sum(x) * sum(x) AS xx,
           n * sum(y * y) - sum(y) * sum(y) AS yy, sum(y) * sum(x * x) - sum(x) * sum(x * y) AS base
    FROM points GROUP BY product_id
)
SELECT product_id, n::INT AS months, xy / xx AS slope, base / xx AS intercept, xy * xy / nullif(xx * yy, 0) AS r_squared
FROM moments
WHERE n >= 3
