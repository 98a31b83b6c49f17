"""Replay stored rows through a streaming job as file-source micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.model.tables import TableSpec
from tillhouse.operators.sizes import estimate_task_count
from tillhouse.session import copy_session
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse

DEFAULT_MICRO_BATCHES = 3

_BYTES_PER_STATE_PARTITION = 1024 * 1024


def split_by_batch(
    warehouse: Warehouse, spec: TableSpec, num_micro_batches: int
) -> list[DataFrame]:
    """Split a table into micro-batches of whole load batches, oldest first."""
    batch_ids = warehouse.table(spec).batch_ids()
    boundaries = [
        len(batch_ids) * index // num_micro_batches
        for index in range(num_micro_batches + 1)
    ]
    return [
        warehouse.read(spec, batch_ids[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def split_by_hash(
    warehouse: Warehouse, spec: TableSpec, num_micro_batches: int
) -> list[DataFrame]:
    """Split a table into micro-batches by hashing its first column, so each spans the full time range."""
    df = warehouse.read(spec)
    bucket = F.pmod(F.xxhash64(spec.columns[0]), F.lit(num_micro_batches))
    return [df.filter(bucket == index) for index in range(num_micro_batches)]


def replay(
    make_writer: Callable[..., DataStreamWriter], *inputs: Sequence[DataFrame]
) -> None:
    """Run a writer over one file stream per input, adding micro-batches to the source directories one at a time.

    The query stops after each micro-batch and restarts from its checkpoint for the next, as a
    scheduled job would.
    """
    num_partitions = max(
        estimate_task_count(df, _BYTES_PER_STATE_PARTITION)
        for batches in inputs
        for df in batches
    )
    spark = copy_session(
        inputs[0][0].sparkSession, {"spark.sql.shuffle.partitions": num_partitions}
    )
    with Scratch(spark) as scratch:
        for batch_dfs in zip(*inputs, strict=True):
            streams = []
            for index, df in enumerate(batch_dfs):
                source_dir = f"{scratch.location}/inbox-{index}"
                df.write.mode("append").parquet(source_dir)
                streams.append(spark.readStream.schema(df.schema).parquet(source_dir))
            writer = make_writer(*streams).option(
                "checkpointLocation", f"{scratch.location}/checkpoint"
            )
            writer.trigger(availableNow=True).start().awaitTermination()
