"""Create the warehouse tables, either empty or populated from existing tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import DIMENSIONS, ENTITIES
from tillhouse.model.tables import WAREHOUSE_TABLES
from tillhouse.operators.constraints import enforce
from tillhouse.operators.frames import union_all
from tillhouse.plans.loading.feeds import quarantine_table, staged_lines_table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

# These violations do not break any job, so the affected rows are copied with a warning.
_TOLERATED_VIOLATIONS = ("max_length", "business_key")


def _clear_load_state(warehouse: Warehouse) -> None:
    """Reset the load state tables, which would otherwise reference rows that no longer exist."""
    state_specs = [
        spec for entity in ENTITIES for spec in (entity.quarantine, entity.settled)
    ]
    state_specs += [
        spec
        for entity in ENTITIES
        for spec in (quarantine_table(entity), staged_lines_table(entity))
    ]
    for table in map(
        warehouse.table, [*state_specs, *(entity.arrivals for entity in DIMENSIONS)]
    ):
        if table.version():
            table.reset()


def create_tables(warehouse: Warehouse) -> None:
    """Create the ten warehouse tables empty, resetting any that already exist."""
    _clear_load_state(warehouse)
    for spec in WAREHOUSE_TABLES:
        warehouse.table(spec).reset()


def _recreate_table(table: Table, rows: DataFrame) -> DataFrame:
    table.reset()
    rows_after_reset = table.read().count()
    table.append(rows)
    stored = table.read()
    return stored.agg(
        F.lit(table.spec.name).alias("table_name"),
        F.lit(len(stored.columns)).alias("column_count"),
        F.lit(rows_after_reset).cast("bigint").alias("rows_after_reset"),
        F.count("*").alias("rows_loaded"),
        F.max(table.spec.primary_key).alias("max_id"),
    )


def init_warehouse(
    spark: SparkSession,
    location: str,
    *,
    strict: bool = False,
    target: str | None = None
) -> DataFrame:
    """Recreate the ten tables at the target and copy all rows from ``location`` unchanged.

    Staging and fact tables are partitioned by batch, so later purges and rollbacks rewrite no data. All
    tables are validated before any is dropped: a missing required value or a duplicate id fails the
    job. Over-length strings and duplicate business keys (including nulls) are copied with a warning,
    unless ``strict`` is set. Returns each table's row count and maximum id, read back from the target.
    """
    source = Warehouse(spark, location)
    warehouse = Warehouse(spark, target or Scratch(spark).location)
    if warehouse.location == source.location:
        raise ValueError(
            "the target must be another folder: a stop after the drop would leave no rows to copy"
        )
    inputs = {spec: source.read(spec) for spec in WAREHOUSE_TABLES}
    tolerated = () if strict else _TOLERATED_VIOLATIONS
    run_concurrently(
        spark, *(partial(enforce, df, spec, tolerated) for spec, df in inputs.items())
    )
    _clear_load_state(warehouse)
    copy_steps = [
        partial(_recreate_table, warehouse.table(spec), df)
        for spec, df in inputs.items()
    ]
    return union_all(run_concurrently(spark, *copy_steps))
