"""Exactly-once micro-batch writes to warehouse tables.

After a restart, Spark may reprocess the last micro-batch. Upserts and inserts of new keys are
already idempotent. Writes that increment a total need :func:`build_progress_metadata`.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.model.tables import TableSpec
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import Table

# Part of the storage layout: key lookups must use the bucket count the table was written with.
_KEY_BUCKETS = 32


def partition_by_key_hash(spec: TableSpec) -> TableSpec:
    """Return the spec hash-partitioned by key, so a micro-batch reads and writes only its keys' buckets."""
    return replace(spec, buckets=_KEY_BUCKETS)


def for_each_micro_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its batch ID.

    Each micro-batch is materialized first. It can then be read repeatedly without re-executing the
    streaming operators, and in the caller's session, where adaptive query execution is enabled.
    """
    spark = stream_df.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            process_batch(scratch.materialize(batch_df), batch_id)

    return stream_df.writeStream.foreachBatch(materialize_and_process)


def build_progress_metadata(table: Table, batch_id: int) -> dict[str, list] | None:
    """Return the commit metadata for ``batch_id``, or None if that micro-batch is already committed to the table.

    The metadata includes the query ID, because batch IDs restart from 0 with a new checkpoint.
    """
    progress = [
        table.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
        batch_id,
    ]
    return None if table.note("delivery") == progress else {"delivery": progress}
