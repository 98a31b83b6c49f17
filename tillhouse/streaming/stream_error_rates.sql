SELECT to_timestamp(start) AS window_start, to_timestamp(start + 86400) AS window_end, count(*) AS staged,
       count(*) FILTER (s.unknown_product) AS unknown_product, count(*) FILTER (units_sold IS NULL) AS null_units,
       count(*) FILTER (s.unknown_product OR units_sold IS NULL) AS bad_rows, 100 * bad_rows > 8 * staged AS alert
FROM (SELECT *, (floor(epoch(row_created) / 21600) - unnest([0, 1, 2, 3])) * 21600 AS start FROM checked_sales) s
GROUP BY start
