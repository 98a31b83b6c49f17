"""Load typed rows into staging tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.entities import Entity
from tillhouse.model.tables import ROW_KEY
from tillhouse.operators.constraints import enforce
from tillhouse.operators.merge import filter_new_rows
from tillhouse.sources.inserts import insert_numbered
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse


def stage_rows(
    warehouse: Warehouse, entity: Entity, df: DataFrame, run_time: datetime
) -> DataFrame:
    """Stage valid rows with new ids, skipping keys already staged for their batch. Return the inserted rows."""
    staging = warehouse.table(entity.staging)
    key = entity.staging.business_key
    if staging.version():
        df = filter_new_rows(df, staging.read(), key)
    return insert_numbered(staging, df.withColumn("row_created", F.lit(run_time)), key)


def stage_batch(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    batch_id: int,
    run_time: datetime,
) -> DataFrame:
    """Stage a DataFrame with ``row_key`` and the entity's columns as one batch. Return the inserted rows.

    The whole batch is rejected if a key is missing or duplicated, a string is too long, or a value
    doesn't fit its column type.
    """
    source = df.select("row_key", *(field.name for field in entity.staging.payload))
    with Scratch(warehouse.spark) as scratch:
        # The source may be a live system, so materialize it to stage exactly the rows that were validated.
        batch = scratch.materialize(source).withColumn("row_batch_id", F.lit(batch_id))
        fields = tuple(
            replace(field, required=True) if field == ROW_KEY else field
            for field in entity.staging.fields
        )
        enforce(batch, replace(entity.staging, fields=fields))
        types = {field.name: field.type for field in entity.staging.fields}
        typed = batch.select(
            [F.col(column).cast(types[column]) for column in batch.columns]
        )
        return stage_rows(warehouse, entity, typed, run_time)
