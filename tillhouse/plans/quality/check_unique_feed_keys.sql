SELECT entity, row_batch_id, nullif(split_part(line, '|', 1), '') AS row_key, count(DISTINCT line_id) AS lines,
       count(DISTINCT line) AS variants, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM feed_lines
WHERE line IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT line_id) > 1
