WITH RECURSIVE
arcs AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour, together
    FROM product_pairs WHERE together >= 2
),
nodes AS (
    SELECT product_id, count(*) AS neighbours, sum(together) AS strength, count(*) OVER () AS n FROM arcs
    GROUP BY product_id
),
scores(iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / n + 0.85 * sum(score * together / strength)
    FROM scores JOIN nodes USING (product_id) JOIN arcs USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE iteration = 20
