WITH batches AS (
    SELECT ref_table, ref_column, ref_row_batch_id, count(*) AS entries, count(DISTINCT ref_id) AS faulty_rows,
           count(ref_id) - count(DISTINCT ref_id) AS repeats
    FROM error_log GROUP BY ALL
)
SELECT *, (
    SELECT arg_max(e.faulty_rows, e.ref_row_batch_id) FROM batches e
    WHERE e.ref_table IS NOT DISTINCT FROM b.ref_table AND e.ref_column IS NOT DISTINCT FROM b.ref_column
      AND e.ref_row_batch_id < b.ref_row_batch_id
) AS previous_faulty_rows
FROM batches b
