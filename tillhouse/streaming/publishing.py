"""Streaming versions of the load jobs. All state is stored in warehouse tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.model.entities import PRODUCT, SALES, Dimension, Fact
from tillhouse.model.tables import FEED_LINES, derived_table
from tillhouse.operators.bloom import bloom_prefilter
from tillhouse.operators.frames import distinct_values
from tillhouse.operators.merge import filter_new_rows
from tillhouse.operators.rules import repair
from tillhouse.plans.loading.clock import run_time_for
from tillhouse.plans.loading.dimensions import (
    get_latest_rows,
    upsert_dimension,
    with_existing_id,
)
from tillhouse.plans.loading.facts import publish_facts
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse, open_target
from tillhouse.streaming.replay import (
    DEFAULT_MICRO_BATCHES,
    split_by_hash,
    split_by_batch,
    replay,
)
from tillhouse.streaming.sinks import partition_by_key_hash, for_each_micro_batch

Clock = Callable[[], datetime]

_MARK_COLUMNS = {"row_key": "string", "mark": "array<bigint>"}


def feed_writer(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that deduplicates feed lines and stores them partitioned by entity and batch.

    A redelivered line keeps its original batch id, so it is found in that batch's partitions however
    late it arrives. The stream therefore needs neither a watermark nor a state store of all ids.
    """
    feed_table = warehouse.table(FEED_LINES)

    def append_new_lines(batch_df: DataFrame, _: int) -> None:
        if batch_ids := distinct_values(batch_df, "row_batch_id"):
            feed_table.append(
                filter_new_rows(
                    batch_df, feed_table.read(batch_ids), "line_id"
                ).distinct()
            )

    if not feed_table.version():
        feed_table.reset()
    return for_each_micro_batch(lines, append_new_lines)


def fact_writer(
    warehouse: Warehouse, entity: Fact, clock: Clock, staged: DataFrame
) -> DataStreamWriter:
    """Build a writer that publishes staged facts with the same logging and quarantine as the batch job."""
    return for_each_micro_batch(
        staged, lambda batch_df, _: publish_facts(warehouse, entity, batch_df, clock())
    )


def dimension_writer(
    warehouse: Warehouse, entity: Dimension, clock: Clock, staged: DataFrame
) -> DataStreamWriter:
    """Build a writer that upserts staged rows, skipping those already superseded by a later batch.

    The dimension's ``row_batch_id`` can't be used for this check: a row published out of order before the
    stream started must still be overwritten. The stream tracks its own high-water mark per key instead.
    """
    dimension = warehouse.table(partition_by_key_hash(entity.table))
    marks_table = warehouse.table(
        partition_by_key_hash(
            derived_table(f"{entity.name}_stream_marks", _MARK_COLUMNS)
        )
    )

    def upsert_newer_rows(batch_df: DataFrame, _: int) -> None:
        previous_marks = bloom_prefilter(
            marks_table.read(marks_table.partitions_of(batch_df)), batch_df, ["row_key"]
        )
        applied = previous_marks.groupBy("row_key").agg(F.max("mark").alias("applied"))
        latest = get_latest_rows(batch_df).withColumn(
            "mark", F.array("row_batch_id", "id")
        )
        updates = latest.join(applied, "row_key", "left").filter(
            F.isnull("applied") | (F.col("mark") > F.col("applied"))
        )
        with Scratch(warehouse.spark) as scratch:
            updates = scratch.materialize(updates)
            # Commit the high-water marks last so that retrying a failed micro-batch reapplies the same rows.
            upsert_dimension(dimension, repair(updates, entity.rules), clock())
            marks_table.append(updates)

    return for_each_micro_batch(staged, upsert_newer_rows)


def stream_feed_intake(
    spark: SparkSession,
    location: str,
    *,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    target: str | None = None,
) -> DataFrame:
    """Stream the feed lines at ``location`` into the target with deduplication, and return the stored lines."""
    warehouse = Warehouse(spark, target or Scratch(spark).location)
    replay(
        partial(feed_writer, warehouse),
        split_by_hash(Warehouse(spark, location), FEED_LINES, deliveries),
    )
    return warehouse.read(FEED_LINES).withColumn(
        "field_count", F.regexp_count("line", F.lit(r"\|")) + 1
    )


def stream_publish_sales(
    spark: SparkSession,
    location: str,
    *,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish staged sales in micro-batches, deduplicated by business key, and return the new facts."""
    warehouse = open_target(spark, location, target)
    last_id_before = warehouse.table(SALES.table).last_id()
    writer = partial(
        fact_writer, warehouse, SALES, partial(run_time_for, target, run_time)
    )
    replay(writer, split_by_batch(warehouse, SALES.staging, deliveries))
    new_facts = warehouse.read(SALES.table).filter(F.col("id") > last_id_before)
    return new_facts.select(
        "row_key", "id", *(field.name for field in SALES.table.payload), "row_batch_id"
    )


def stream_publish_products(
    spark: SparkSession,
    location: str,
    *,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert staged products as an out-of-order stream and return the product dimension."""
    warehouse = open_target(spark, location, target)
    products = warehouse.table(PRODUCT.table)
    last_id_before = products.last_id()
    writer = partial(
        dimension_writer, warehouse, PRODUCT, partial(run_time_for, target, run_time)
    )
    replay(writer, split_by_hash(warehouse, PRODUCT.staging, deliveries))
    return with_existing_id(products, last_id_before).drop(
        "row_created", "row_modified"
    )
