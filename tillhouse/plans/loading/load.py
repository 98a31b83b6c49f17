"""Run the end-to-end load: publish dimensions, publish facts, then purge staging.

The result is equivalent to loading batches sequentially, but each table is read and written once for
all batches. To achieve this, the load records the batch that introduced each new product and store, and
a fact only joins to dimension rows that arrived in its own batch or earlier.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sales_measures
from tillhouse.model.entities import (
    DIMENSIONS,
    ENTITIES,
    FACTS,
    SALES,
    Dimension,
    Entity,
    Fact,
)
from tillhouse.model.tables import STAGING_TABLES, derived_table
from tillhouse.operators.frames import scalar_aggregate, union_all
from tillhouse.operators.sizes import summary_tasks
from tillhouse.operators.skew import HotKeyDetector, aggregate_by_key
from tillhouse.plans.loading.calendar import FIRST_DAY, LAST_DAY, add_missing_days
from tillhouse.plans.loading.clock import run_time_for
from tillhouse.plans.loading.dimensions import (
    publish_dimensions,
    with_rejection_reasons,
)
from tillhouse.plans.loading.facts import fact_outcomes, publish_facts, store_outcomes
from tillhouse.plans.loading.feeds import stage_feed
from tillhouse.plans.loading.outcomes import (
    INSERTED,
    MATCHED,
    REJECTED,
    decide,
    published_keys,
    with_outcome,
)
from tillhouse.plans.loading.purge import delete_batches
from tillhouse.plans.star import StarSchema
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse, open_target

LOAD_JOURNAL = derived_table(
    "load_journal",
    {
        "entity": "string",
        "row_batch_id": "bigint",
        "staged": "bigint",
        INSERTED: "bigint",
        MATCHED: "bigint",
        REJECTED: "bigint",
        "table_rows": "bigint",
        "run_time": "timestamp",
    },
)
MONTHLY_TURNOVER = derived_table(
    "monthly_turnover",
    {
        "store_name": "string",
        "product_name": "string",
        "year_month": "string",
        "units": "bigint",
        "turnover": TOTAL_TYPE,
        "costs": TOTAL_TYPE,
    },
)


def _build_journal_entries(
    entity: Entity, classified: DataFrame, table_before: DataFrame
) -> DataFrame:
    """Build per-batch outcome counts lazily, so the table is only counted if the run writes its journal."""
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in (INSERTED, MATCHED, REJECTED)
    ]
    batch_counts = classified.groupBy("row_batch_id").agg(
        F.count("*").alias("staged"), *outcome_counts
    )
    return batch_counts.withColumns(
        {
            "entity": F.lit(entity.name),
            "rows_before": scalar_aggregate(table_before, F.count("*")),
        }
    )


class LoadRun:
    """A single load of a set of staged batches. Call its steps in the order they are defined.

    A run can be interrupted at any point. Every write is atomic and idempotent, so rerunning the
    batches still in staging produces the same tables as an uninterrupted run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        batch_ids: Sequence[int],
        run_time: datetime,
        scratch: Scratch,
    ):
        self._warehouse = warehouse
        self._batch_ids = batch_ids
        self._run_time = run_time
        self._scratch = scratch
        self._accounts: list[DataFrame] = []
        self._staging_at_start = {
            entity: self._staging_state(entity) for entity in ENTITIES
        }

    def publish_dimensions(self) -> None:
        """Record the batch that introduces each new product and store, then publish both dimensions."""
        spark = self._warehouse.spark
        self._accounts += run_concurrently(
            spark, *(partial(self._record_arrivals, entity) for entity in DIMENSIONS)
        )
        publish_dimensions(self._warehouse, DIMENSIONS, self._batch_ids, self._run_time)

    def publish_facts(self, entities: Sequence[Fact] = FACTS) -> None:
        """Publish facts, resolving dimension keys as of each fact's batch."""
        arrivals = {
            entity.name: self._unpurged_arrivals(entity) for entity in DIMENSIONS
        }
        steps = [partial(self._publish_fact, entity, arrivals) for entity in entities]
        self._accounts += run_concurrently(self._warehouse.spark, *steps)

    def write_journal(self) -> DataFrame:
        """Write and return the counts per entity and batch, including the table's row count after each batch."""
        cumulative_inserted = F.sum(INSERTED).over(
            Window.partitionBy("entity").orderBy("row_batch_id")
        )
        entries = union_all(self._accounts).withColumns(
            {
                "table_rows": F.col("rows_before") + cumulative_inserted,
                "run_time": F.lit(self._run_time),
            }
        )
        return self._warehouse.table(LOAD_JOURNAL).append(entries).drop("run_time")

    def purge(self) -> None:
        """Delete the batches from staging. Tables where those batches changed mid-run are left for the next run."""
        # Purge facts first: while any remain staged, a rerun needs the staged dimension batches to select arrivals.
        for entities in (FACTS, DIMENSIONS):
            unchanged = [
                entity
                for entity in entities
                if self._staging_state(entity) == self._staging_at_start[entity]
            ]
            delete_batches(
                self._warehouse,
                [entity.staging for entity in unchanged],
                self._batch_ids,
            )

    def _staging_state(self, entity: Entity) -> str:
        return self._warehouse.table(entity.staging).fingerprint(self._batch_ids)

    def _staged(self, entity: Entity) -> DataFrame:
        return self._warehouse.read(entity.staging, self._batch_ids)

    def _record_arrivals(self, entity: Dimension) -> DataFrame:
        staged = with_rejection_reasons(
            self._staged(entity).select("id", "row_key", "row_batch_id")
        )
        existing_keys = published_keys(self._warehouse, entity, staged)
        classified = self._scratch.materialize(
            decide(staged, existing_keys, HotKeyDetector(staged, "row_key"))
        )
        self._warehouse.table(entity.arrivals).append(
            with_outcome(classified, INSERTED)
        )
        return _build_journal_entries(
            entity, classified, self._warehouse.read(entity.table)
        )

    def _unpurged_arrivals(self, entity: Dimension) -> DataFrame:
        staged_batch_ids = self._warehouse.table(entity.staging).batch_ids()
        return self._warehouse.read(entity.arrivals).filter(
            F.col("row_batch_id").isin(staged_batch_ids)
        )

    def _publish_fact(
        self, entity: Fact, arrivals: Mapping[str, DataFrame]
    ) -> DataFrame:
        table_before = self._warehouse.read(entity.table)
        classified = self._scratch.materialize(
            fact_outcomes(self._warehouse, entity, self._staged(entity), arrivals)
        )
        store_outcomes(self._warehouse, entity, classified, self._run_time)
        return _build_journal_entries(entity, classified, table_before)


def load_batches(
    warehouse: Warehouse, batch_ids: Sequence[int] | None, run_time: datetime
) -> DataFrame:
    """Run all steps of a :class:`LoadRun`, by default over every staged batch, and return its journal entries."""
    if batch_ids is None:
        batch_ids = warehouse.batch_ids(*STAGING_TABLES)
    with Scratch(warehouse.spark) as scratch:
        load_run = LoadRun(warehouse, batch_ids, run_time, scratch)
        load_run.publish_dimensions()
        load_run.publish_facts()
        journal = load_run.write_journal()
        load_run.purge()
    return journal


def run_warehouse_load(
    spark: SparkSession,
    location: str,
    *,
    batch_ids: Sequence[int] | None = None,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the standard load: publish and purge the staged batches, and return row counts by outcome.

    Per entity and batch, ``staged`` is the sum of ``inserted``, ``matched`` (the key was already published)
    and ``rejected`` (quarantined with rejection reasons).
    """
    return load_batches(
        open_target(spark, location, target), batch_ids, run_time_for(target, run_time)
    )


def load_delivered_feeds(
    spark: SparkSession,
    location: str,
    *,
    batch_ids: Sequence[int] | None = None,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stage the four raw feeds, populate the calendar and load the staged batches."""
    warehouse = open_target(spark, location, target)
    run_time = run_time_for(target, run_time)
    staging_steps = [
        partial(stage_feed, warehouse, entity, batch_ids, run_time)
        for entity in ENTITIES
    ]
    run_concurrently(
        spark, partial(add_missing_days, warehouse, start, end), *staging_steps
    )
    return load_batches(warehouse, batch_ids, run_time)


def load_and_report_turnover(
    spark: SparkSession,
    location: str,
    *,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish staged products, stores and sales, then write and return the monthly turnover report.

    All dimension batches are published first, so a sale loads even if its product arrived in a later batch.
    Staging is not purged. Product name and price changes also apply to past months.
    """
    warehouse = open_target(spark, location, target)
    run_time = run_time_for(target, run_time)
    # Snapshot before publishing: a new product or store may be assigned an id that an orphaned sale references.
    existing_sales = StarSchema(spark, warehouse.location).matched_sales()
    publish_dimensions(warehouse, DIMENSIONS, None, run_time)
    new_sales = publish_facts(warehouse, SALES, warehouse.read(SALES.staging), run_time)

    star = StarSchema(spark, warehouse.location)
    group_keys = ["store_name", "product_name", "year_month"]
    sales = star.attach_priced(
        existing_sales.unionByName(new_sales), "store_name", "year_month"
    )
    tasks = summary_tasks(star.sales)
    detector = star.hot_groups(group_keys)
    report = warehouse.table(MONTHLY_TURNOVER)
    report.overwrite(
        aggregate_by_key(
            sales,
            group_keys,
            lambda df: df.groupBy(group_keys).agg(*sales_measures()),
            tasks,
            detector,
        )
    )
    return report.read()
