"""Update or delete published facts. Regular publishing is append-only."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import FACTS, Fact
from tillhouse.model.tables import FACT_SALES, STG_SALES, TableSpec
from tillhouse.operators.bloom import bloom_prefilter
from tillhouse.operators.frames import distinct_values, union_all
from tillhouse.operators.merge import update
from tillhouse.operators.skew import skew_join
from tillhouse.plans.loading.dimensions import get_latest_rows
from tillhouse.plans.loading.outcomes import settle
from tillhouse.plans.quality.published import double_loaded_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.inserts import insert_if_absent
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, open_target

REMOVED_SALES = TableSpec("removed_sales", FACT_SALES.fields, starts_empty=True)


def apply_sales_corrections(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Update published sales to their latest staged quantity and return the changes.

    A corrected sale keeps its id and moves to the batch that corrected it. Only the affected batch
    partitions are rewritten, and they are replaced atomically.
    """
    warehouse = open_target(spark, location, target)
    sales = warehouse.table(FACT_SALES)
    staged = (
        warehouse.read(STG_SALES)
        .select("row_key", "row_batch_id", "id", "units_sold")
        .dropna()
    )
    latest = get_latest_rows(staged).selectExpr(
        "row_key", "units_sold AS new_units", "row_batch_id AS new_batch_id"
    )
    published = bloom_prefilter(sales.read(), staged, ["row_key"]).selectExpr(
        "id", "row_key", "units_sold AS old_units", "row_batch_id AS old_batch_id"
    )
    changes = materialize(
        skew_join(published, latest, "row_key").filter(
            F.col("old_units") != F.col("new_units")
        )
    )

    if batch_ids := distinct_values(changes, "old_batch_id"):
        updates = changes.selectExpr(
            "id", "new_units AS units_sold", "new_batch_id AS row_batch_id"
        )
        sales.replace_partitions(
            batch_ids, update(sales.read(batch_ids), updates, "id")
        )
    return changes.select(
        "id", "row_key", "old_units", "new_units", "old_batch_id", "new_batch_id"
    )


def remove_double_loaded_sales(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Delete sales duplicated from an earlier batch and return the row and unit counts removed per batch.

    The full rows are archived to ``removed_sales`` first so that they can be restored.
    """
    warehouse = open_target(spark, location, target)
    sales = warehouse.table(FACT_SALES)
    duplicates = materialize(double_loaded_sales(spark, warehouse.location))
    if batch_ids := distinct_values(duplicates, "row_batch_id"):
        batch_rows = sales.read(batch_ids)
        insert_if_absent(
            warehouse.table(REMOVED_SALES),
            batch_rows.join(duplicates, "id", "left_semi"),
            "id",
        )
        sales.replace_partitions(
            batch_ids,
            batch_rows.join(duplicates, "id", "left_anti"),
            last_id=sales.last_id(),
        )
    by_batch = duplicates.groupBy("row_batch_id")
    return by_batch.agg(
        F.count("*").alias("rows_removed"), F.sum("units_sold").alias("units_removed")
    )


def _roll_back(warehouse: Warehouse, fact: Fact, batch_ids: list[int]) -> DataFrame:
    table = warehouse.table(fact.table)
    removed = table.read(batch_ids).withColumn("removed", F.lit(True))
    settle(
        warehouse,
        fact,
        warehouse.read(fact.quarantine).filter(F.col("row_batch_id").isin(batch_ids)),
        "rolled_back",
    )
    table.delete_batches(batch_ids)
    all_rows = removed.unionByName(table.read().withColumn("removed", F.lit(False)))
    aggregates = []
    for suffix, condition in (
        ("removed", F.col("removed")),
        ("left", ~F.col("removed")),
    ):
        aggregates.append(F.count_if(condition).alias(f"rows_{suffix}"))
        aggregates.append(
            F.sum(F.when(condition, F.col(fact.quantity)).otherwise(0)).alias(
                f"quantity_{suffix}"
            )
        )
    return all_rows.groupBy(F.lit(fact.table.name).alias("table_name"), "store_id").agg(
        *aggregates
    )


def roll_back_fact_batch(
    spark: SparkSession,
    location: str,
    *,
    batch_id: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Roll back a load by deleting one batch (the latest by default) from both fact tables.

    Return the removed and remaining totals per store. The batch's rows are also removed from
    quarantine so that a retry cannot partially reload it.
    """
    warehouse = open_target(spark, location, target)
    batch_ids = (
        warehouse.batch_ids(*(fact.table for fact in FACTS))[-1:]
        if batch_id is None
        else [batch_id]
    )
    return union_all(
        run_concurrently(
            spark, *(partial(_roll_back, warehouse, fact, batch_ids) for fact in FACTS)
        )
    )
