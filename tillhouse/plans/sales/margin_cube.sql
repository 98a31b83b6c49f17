SELECT grouping(city, category, year)::INT AS level, city, category, year, sum(units_sold)::BIGINT AS units,
       sum(units_sold * price) AS turnover, sum(units_sold * cost) AS costs, turnover - costs AS margin,
       margin::DOUBLE / nullif(turnover, 0)::DOUBLE AS margin_rate
FROM sales_star
GROUP BY CUBE (city, category, year)
HAVING count(*) > 0
