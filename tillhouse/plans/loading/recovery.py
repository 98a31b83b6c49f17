"""Recovery jobs for interrupted loads and late-arriving dimensions."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import DIMENSIONS, FACTS, SALES, Fact
from tillhouse.model.tables import STAGING_TABLES
from tillhouse.operators.frames import union_all
from tillhouse.operators.sizes import summary_tasks
from tillhouse.operators.skew import HotKeyDetector, aggregate_by_key
from tillhouse.plans.loading.calendar import FIRST_DAY, LAST_DAY, add_missing_days
from tillhouse.plans.loading.clock import DRY_RUN_TIME, run_time_for
from tillhouse.plans.loading.dimensions import publish_dimensions
from tillhouse.plans.loading.facts import fact_outcomes, insert_facts, publish_facts
from tillhouse.plans.loading.load import LoadRun, load_batches
from tillhouse.plans.loading.outcomes import INSERTED, settle, with_outcome
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch, materialize
from tillhouse.sources.warehouse import Warehouse, open_target


def _batch_totals(facts: DataFrame, entity: Fact, row_count: int | None) -> DataFrame:
    """Compute control totals per batch.

    Ids and keys are deduplicated in separate passes, as two distinct counts in one aggregation would triple its rows.
    """
    aggregates = F.count("*").alias("row_count"), F.sum(entity.quantity).alias(
        "quantity"
    )
    tasks = summary_tasks(facts, row_count=row_count)
    detector = HotKeyDetector(facts, "id", "row_key")
    ids = aggregate_by_key(
        facts,
        "id",
        lambda df: df.groupBy("row_batch_id", "id").agg(*aggregates),
        tasks,
        detector,
    )
    keys = aggregate_by_key(
        facts,
        "row_key",
        lambda df: df.select("row_batch_id", "row_key").distinct(),
        tasks,
        detector,
    )
    return (
        ids.unionByName(
            keys.select("row_batch_id", F.lit(True).alias("is_key")),
            allowMissingColumns=True,
        )
        .groupBy(F.lit(entity.table.name).alias("table_name"), "row_batch_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("id").alias("distinct_ids"),
            F.count("is_key").alias("distinct_keys"),
            F.sum("quantity").alias("quantity"),
        )
    )


def control_totals(warehouse: Warehouse, journal: DataFrame | None = None) -> DataFrame:
    """Return the row count, distinct id and key counts, and total quantity per fact table and batch.

    Null counts as one distinct key. Passing the latest load's ``journal`` avoids counting the tables
    to size the tasks; it is not used for the totals themselves.
    """
    row_counts = (
        {}
        if journal is None
        else dict(journal.groupBy("entity").max("table_rows").collect())
    )
    return union_all(
        _batch_totals(warehouse.read(entity.table), entity, row_counts.get(entity.name))
        for entity in FACTS
    )


def resume_stopped_load(spark: SparkSession, location: str) -> DataFrame:
    """Simulate a restart on a branch and return control totals to verify that no rows were lost or duplicated.

    A load of the oldest batch is interrupted between publishing sales and inventory. A second run,
    given only the warehouse location, then loads everything still staged. Recovering from a real
    failure requires only that second run, which is a standard ``run_warehouse_load``.
    """
    warehouse = open_target(spark, location, None)
    with Scratch(spark) as scratch:
        interrupted_run = LoadRun(
            warehouse, warehouse.batch_ids(*STAGING_TABLES)[:1], DRY_RUN_TIME, scratch
        )
        interrupted_run.publish_dimensions()
        interrupted_run.publish_facts([SALES])

    reopened = Warehouse(spark, warehouse.location)
    journal = load_batches(reopened, None, DRY_RUN_TIME)
    return control_totals(reopened, journal)


def retry_rejected(warehouse: Warehouse, entity: Fact, run_time: datetime) -> DataFrame:
    """Publish quarantined facts that are now valid and return them with their ``earlier_reasons``.

    Only rejected rows can change outcome on retry, so this is equivalent to republishing their batches,
    but reads far less data and still works after staging is purged. Recovered rows are released from quarantine.
    """
    quarantined = warehouse.read(entity.quarantine).withColumnRenamed(
        "reasons", "earlier_reasons"
    )
    recovered = materialize(
        with_outcome(fact_outcomes(warehouse, entity, quarantined), INSERTED)
    )
    insert_facts(warehouse, entity, recovered, run_time)
    settle(warehouse, entity, recovered, "recovered")
    return recovered.select(
        F.lit(entity.name).alias("entity"),
        "row_key",
        F.col("id").alias("staged_id"),
        "row_batch_id",
        "earlier_reasons",
    )


def _retry_all_facts(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    retry_steps = [partial(retry_rejected, warehouse, fact, run_time) for fact in FACTS]
    return union_all(run_concurrently(warehouse.spark, *retry_steps))


def retry_rejected_facts(
    spark: SparkSession,
    location: str,
    *,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the staged batches, populate the calendar, then publish all quarantined facts that are now valid.

    Returns the recovered facts with their original rejection reasons.
    """
    warehouse = open_target(spark, location, target)
    run_time = run_time_for(target, run_time)
    load_batches(warehouse, None, run_time)
    add_missing_days(warehouse, start, end)
    return _retry_all_facts(warehouse, run_time)


def republish_skipped_facts(
    spark: SparkSession,
    location: str,
    *,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish staged facts, then staged dimensions, then retry the facts rejected for a missing dimension row.

    Returns the recovered facts, with ``waited_for`` naming the missing dimension: ``product``, ``store`` or ``both``.
    """
    warehouse = open_target(spark, location, target)
    run_time = run_time_for(target, run_time)
    publish_steps = [
        partial(publish_facts, warehouse, fact, warehouse.read(fact.staging), run_time)
        for fact in FACTS
    ]
    run_concurrently(spark, *publish_steps)
    publish_dimensions(warehouse, DIMENSIONS, None, run_time)
    recovered = _retry_all_facts(warehouse, run_time)
    reasons = F.col("earlier_reasons")
    missing_dimension = F.when(reasons == "store,product", "both").otherwise(reasons)
    return recovered.withColumn("waited_for", missing_dimension).drop("earlier_reasons")
