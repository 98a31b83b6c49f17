"""Sequential ids and running totals over a whole table, without a single-partition window.

Rows are split into ordered buckets. Only the bucket totals, a few per shuffle partition, are collected
to the driver; each task then adds its bucket's offset to a running sum within the bucket.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import column_list, literal_array
from tillhouse.operators.sizes import estimate_task_count
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_BUCKETS_PER_TASK = 8
_MAX_ID_BUCKETS = 2**15


def _accumulate_by_bucket(
    rows: DataFrame,
    bucket_count: int,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> tuple[DataFrame, dict]:
    sums = rows.groupBy("bucket").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    sums_by_bucket = {row["bucket"]: row.asDict() for row in sums.collect()}
    running_window = (
        Window.partitionBy("bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums, totals = {}, {}
    for name, amount in amounts.items():
        bucket_totals = (
            sums_by_bucket.get(bucket, {}).get(name) or 0
            for bucket in range(bucket_count)
        )
        *offsets, totals[name] = accumulate(bucket_totals, initial=0)
        offset = literal_array(offsets, sums.schema[name].dataType.simpleString())[
            F.col("bucket")
        ]
        running_sums[name] = offset + F.sum(amount).over(running_window)
    return rows.withColumns(running_sums).drop("bucket"), totals


def running_totals(
    rows: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Add a running total of each amount by ``order``, which must have no ties. Also return the grand totals."""
    bucket_count = estimate_task_count(rows)
    # Range boundaries are resampled on each evaluation, so materialize the buckets before using them.
    bucketed = rows.repartitionByRange(bucket_count, *order).withColumn(
        "bucket", F.spark_partition_id()
    )
    return _accumulate_by_bucket(materialize(bucketed), bucket_count, order, amounts)


def assign_ids(
    rows: DataFrame, key: str | Sequence[str], last_id: int
) -> tuple[DataFrame, int]:
    """Assign gapless sequential ``id`` values starting after ``last_id``. Also return the new last id.

    Ids are ordered by a hash of the unique ``key``. This distributes keys evenly and keeps the ids
    deterministic across partitionings and task retries.
    """
    keys = column_list(key)
    bucket_count = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_ID_BUCKETS
    )
    digest = F.md5(F.concat_ws("|", *(F.col(column).cast("string") for column in keys)))
    hashed = rows.withColumn(
        "key_hash", F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    )
    bucketed = hashed.withColumn(
        "bucket", F.shiftright(F.col("key_hash") * bucket_count, 32).cast("int")
    )
    numbered, totals = _accumulate_by_bucket(
        bucketed, bucket_count, ["key_hash", *keys], {"id": F.lit(1)}
    )
    return (
        numbered.withColumn("id", F.col("id") + last_id).drop("key_hash"),
        last_id + totals["id"],
    )
