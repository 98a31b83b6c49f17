WITH
days AS (SELECT store_id, day, sum(amount) AS turnover FROM valued_sales GROUP BY ALL),
centred AS (
    SELECT *, median(turnover::DECIMAL(34, 4)) OVER (PARTITION BY store_id, dayofweek(day)) AS usual FROM days
),
scaled AS (
    SELECT *, median(abs(turnover - usual)::DECIMAL(34, 4)) OVER peers AS spread, count(*) OVER peers AS peer_count
    FROM centred WINDOW peers AS (PARTITION BY store_id, dayofweek(day))
)
SELECT store_id, day, turnover, usual::DOUBLE AS usual, spread::DOUBLE AS spread,
       (turnover - usual)::DOUBLE / spread::DOUBLE AS score
FROM scaled
WHERE peer_count >= 5 AND spread > 0 AND abs(turnover - usual) > 5 * spread
