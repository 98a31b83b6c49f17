"""Publish products and stores: log rule violations, repair invalid values, then upsert on the business key."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import join_matching_names
from tillhouse.model.entities import PRODUCT, STORE, Dimension
from tillhouse.operators.merge import last_per_key, filter_new_rows, update
from tillhouse.operators.numbering import assign_ids
from tillhouse.operators.rules import repair
from tillhouse.plans.loading.clock import run_time_for
from tillhouse.plans.loading.errors import log_dimensions
from tillhouse.plans.loading.outcomes import set_aside
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse, open_target


def with_rejection_reasons(staged: DataFrame) -> DataFrame:
    """Add a ``reasons`` column. Only a missing key rejects a dimension row; other violations can be repaired."""
    return staged.withColumn(
        "reasons", join_matching_names({"row_key": F.isnull("row_key")})
    )


def get_latest_rows(staged: DataFrame) -> DataFrame:
    """Return the latest row per non-null key, equivalent to publishing the batches in ascending order."""
    return last_per_key(
        staged.filter(F.isnotnull("row_key")), "row_key", ["row_batch_id", "id"]
    )


def upsert_dimension(dimension: Table, staged: DataFrame, run_time: datetime) -> None:
    """Upsert the latest row per key into a dimension. The ``staged`` rows must already be repaired.

    An existing key keeps its ``id`` and ``row_created``. Its other columns are overwritten, even if
    the staged row is unchanged or from an older batch. A new key gets the next id. For a bucketed
    dimension, only the buckets of the staged keys are read and written.
    """
    attributes = [field.name for field in dimension.spec.payload]
    latest = get_latest_rows(staged).select("row_key", *attributes, "row_batch_id")
    with Scratch(dimension.spark) as scratch:
        changes = scratch.materialize(latest).withColumn(
            "row_modified", F.lit(run_time)
        )
        buckets = dimension.partitions_of(changes) if dimension.spec.buckets else None
        current = dimension.read(buckets)
        # Materialize because assign_ids reads its input twice and would repeat the join against the dimension.
        new_rows = scratch.materialize(
            filter_new_rows(changes, current, "row_key")
        ).withColumn("row_created", F.lit(run_time))
        inserts, last_id = assign_ids(new_rows, "row_key", dimension.last_id())
        merged = update(current, changes, "row_key").unionByName(inserts)
        if buckets is None:
            dimension.overwrite(merged, last_id=last_id)
        else:
            dimension.replace_partitions(buckets, merged, last_id=last_id)


def publish_dimensions(
    warehouse: Warehouse,
    entities: Sequence[Dimension],
    batch_ids: Sequence[int] | None,
    run_time: datetime,
) -> None:
    """Log rule violations, quarantine rows without a key, and repair and upsert the rest.

    Staging is not modified. Each write is idempotent.
    """
    steps = [partial(log_dimensions, warehouse, entities, batch_ids)]
    for entity in entities:
        staged = warehouse.read(entity.staging, batch_ids)
        steps.append(
            partial(
                set_aside,
                warehouse,
                entity,
                with_rejection_reasons(staged).filter(F.isnull("row_key")),
            )
        )
        steps.append(
            partial(
                upsert_dimension,
                warehouse.table(entity.table),
                repair(staged, entity.rules),
                run_time,
            )
        )
    run_concurrently(warehouse.spark, *steps)


def with_existing_id(dimension: Table, previous_last_id: int) -> DataFrame:
    """Return the dimension with a ``kept_id`` column: the id for pre-existing rows, null for new rows."""
    existing_id = F.when(F.col("id") <= previous_last_id, F.col("id")).alias("kept_id")
    other_columns = [
        column for column in dimension.spec.columns if column not in ("row_key", "id")
    ]
    return dimension.read().select("row_key", "id", existing_id, *other_columns)


def _publish(
    warehouse: Warehouse,
    entity: Dimension,
    batch_ids: Sequence[int] | None,
    run_time: datetime,
) -> DataFrame:
    dimension = warehouse.table(entity.table)
    previous_last_id = dimension.last_id()
    publish_dimensions(warehouse, [entity], batch_ids, run_time)
    return with_existing_id(dimension, previous_last_id)


def publish_products(
    spark: SparkSession,
    location: str,
    *,
    batch_ids: Sequence[int] | None = None,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish staged products and return the product dimension.

    A missing name or category becomes ``n/a``; a missing or negative cost or price becomes 0.
    """
    return _publish(
        open_target(spark, location, target),
        PRODUCT,
        batch_ids,
        run_time_for(target, run_time),
    )


def publish_stores(
    spark: SparkSession,
    location: str,
    *,
    batch_ids: Sequence[int] | None = None,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish staged stores and return the store dimension.

    A missing name, city or location becomes ``n/a``.
    """
    return _publish(
        open_target(spark, location, target),
        STORE,
        batch_ids,
        run_time_for(target, run_time),
    )
