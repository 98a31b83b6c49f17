SELECT category, date_trunc('month', day)::DATE AS month_start,
       sum(greatest(net, 0))::BIGINT AS sold_units, sum(greatest(-net, 0))::BIGINT AS returned_units,
       sum(greatest(-net, 0) * price) AS refunds, returned_units / nullif(sold_units, 0) AS return_rate
FROM (
    SELECT receipt, store_id, day, product_id, category, price, sum(units_sold)::BIGINT AS net FROM valued_sales
    GROUP BY ALL
)
GROUP BY 1, 2
