"""Delete batches from staging."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.tables import STAGING_TABLES, WAREHOUSE_TABLES, TableSpec
from tillhouse.operators.frames import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse, open_target

_STAGING_BY_NAME = {spec.name: spec for spec in STAGING_TABLES}


def delete_batches(
    warehouse: Warehouse, specs: Sequence[TableSpec], batch_ids: Collection[int]
) -> None:
    """Delete the batches from each table. Tables with no matching batches are left unchanged."""
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.table(spec).delete_batches, batch_ids) for spec in specs),
    )


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List the unreferenced folders written by the ten warehouse tables, for a retention policy to remove.

    These contain purged and rolled-back batches, old dimension versions, and failed or in-progress writes.
    Input files are never included, but a branch may still read the listed folders.
    """
    return [
        folder
        for spec in WAREHOUSE_TABLES
        for folder in warehouse.table(spec).unused_folders()
    ]


def purge_batch(
    spark: SparkSession,
    location: str,
    *,
    batch_id: int | None = None,
    tables: Sequence[str] = tuple(_STAGING_BY_NAME),
    target: str | None = None,
) -> DataFrame:
    """Delete one batch (the oldest by default) from staging and return the remaining rows.

    The batch is deleted even if it was never published. Its files are retained; :func:`unused_folders` lists them.
    """
    if unknown := set(tables) - set(_STAGING_BY_NAME):
        raise ValueError(
            f"only staging tables can be purged, not {', '.join(sorted(unknown))}"
        )
    warehouse = open_target(spark, location, target)
    specs = [_STAGING_BY_NAME[name] for name in tables]
    delete_batches(
        warehouse,
        specs,
        warehouse.batch_ids(*specs)[:1] if batch_id is None else [batch_id],
    )
    return union_all(
        warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"), "id", "row_key", "row_batch_id"
        )
        for spec in specs
    )
