SELECT store_id, year,
       (row_number() OVER (PARTITION BY store_id, year ORDER BY turnover DESC, product_id))::INT AS position,
       product_id, product_name, units, turnover,
       turnover::DOUBLE / nullif(sum(turnover) OVER (PARTITION BY store_id, year), 0)::DOUBLE AS share
FROM (
    SELECT store_id, year(day)::INT AS year, product_id, product_name, sum(units_sold)::BIGINT AS units,
           sum(amount) AS turnover
    FROM valued_sales GROUP BY ALL
)
QUALIFY position <= 10
