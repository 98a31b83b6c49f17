-- Works on code points, because DuckDB's own edit distance counts bytes.
WITH
names AS (
    SELECT name, count(*) AS products,
           regexp_replace(trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '),
                          ' +', ' ', 'g') AS plain
    FROM dim_product GROUP BY name HAVING plain NOT IN ('', 'n/a')
),
holes AS (
    SELECT name, place, left(plain, place) || substr(plain, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(plain))) AS place FROM names)
),
near(one, other) AS (
    SELECT a.name, b.name FROM holes a JOIN holes b USING (place, rest)
    UNION SELECT a.name, b.name FROM holes a JOIN names b ON a.rest = b.plain
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, (a.plain <> b.plain)::INT AS distance,
       a.products AS products_a, b.products AS products_b
FROM near JOIN names a ON a.name = least(one, other) JOIN names b ON b.name = greatest(one, other)
WHERE one <> other
