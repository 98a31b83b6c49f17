WITH
observations AS (
    SELECT * FROM (
        SELECT row_key, row_modified AS seen, 0 AS staged, id, cost, price FROM dim_product
        UNION ALL SELECT row_key, row_created, 1, id, cost, price FROM repaired_products
    )
    WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key, seen ORDER BY staged DESC, id DESC) = 1
),
changes AS (
    SELECT * FROM observations
    QUALIFY [cost, price] IS DISTINCT FROM lag([cost, price]) OVER (PARTITION BY row_key ORDER BY seen)
)
SELECT row_key, (row_number() OVER timeline)::INT AS version, cost, price,
       seen AS valid_from, lead(seen) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY row_key ORDER BY seen)
