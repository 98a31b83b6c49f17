"""Parse raw feed lines and load them into staging.

Each line contains the business key followed by the entity's staging columns, delimited by ``|``
without quoting; an empty field is null. Staging accepts nulls and negative numbers, which are handled
during publishing. It rejects values that do not fit its schema.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.functions.parsing import parse_as_type
from tillhouse.model.entities import INVENTORY, PRODUCT, SALES, STORE, Entity
from tillhouse.model.tables import FEED_LINES, ROW_KEY, Field, TableSpec, derived_table
from tillhouse.operators.merge import filter_new_rows
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.plans.loading.clock import run_time_for
from tillhouse.plans.loading.staging import stage_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.inserts import insert_if_absent
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, open_target


def quarantine_table(entity: Entity) -> TableSpec:
    """Return the spec of the quarantine table for an entity's rejected feed lines."""
    columns = {field.name: field.type for field in FEED_LINES.fields}
    return derived_table(
        f"refused_{entity.name}_lines", {**columns, "status": "string"}
    )


def staged_lines_table(entity: Entity) -> TableSpec:
    """Return the spec of the table tracking an entity's staged line ids, which is retained when staging is purged."""
    return derived_table(f"staged_{entity.name}_lines", {"line_id": "bigint"})


def _line_fields(entity: Entity) -> tuple[Field, ...]:
    return (ROW_KEY, *entity.staging.payload)


def parse_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse and deduplicate lines, adding a ``status`` and the entity's typed fields (null unless ``staged``).

    A rejected line's status is the first check it fails: ``malformed`` (wrong number of fields),
    ``no_key``, ``too_long``, ``bad_value`` or ``duplicate`` (an earlier valid line in the batch has
    the same key).
    """
    fields = _line_fields(entity)
    raw_values = {
        field: F.nullif(F.get("texts", index), F.lit(""))
        for index, field in enumerate(fields)
    }
    split = lines.withColumn("texts", F.split("line", r"\|", len(fields) + 1))
    typed = split.withColumns(
        {
            field.name: parse_as_type(raw, field.type)
            for field, raw in raw_values.items()
        }
    )
    rejection_reason = (
        F.when(F.col("line").isNull() | (F.size("texts") != len(fields)), "malformed")
        .when(F.col("row_key").isNull(), "no_key")
        .when(
            any_of(
                F.length(field.name) > field.max_length
                for field in fields
                if field.max_length
            ),
            "too_long",
        )
        .when(
            any_of(
                raw.isNotNull() & F.isnull(field.name)
                for field, raw in raw_values.items()
            ),
            "bad_value",
        )
    )
    first_valid_line = {
        "first_line_id": F.min(F.when(F.isnull("fault"), F.col("line_id")))
    }
    validated = typed.withColumn("fault", rejection_reason).drop("texts")
    validated = with_group_aggregates(
        validated, entity.staging.business_key, first_valid_line
    )
    status = F.coalesce(
        "fault",
        F.when(F.col("line_id") > F.col("first_line_id"), "duplicate"),
        F.lit("staged"),
    )
    # Identical lines share a key and therefore a partition, so deduplicating here avoids a second shuffle.
    classified = validated.distinct().withColumn("status", status)
    values = [
        F.when(F.col("status") == "staged", F.col(field.name)).alias(field.name)
        for field in fields
    ]
    return classified.select(*lines.columns, "status", *values)


def _stage_new_lines(
    warehouse: Warehouse, entity: Entity, valid_lines: DataFrame, run_time: datetime
) -> None:
    tracking_table = warehouse.table(staged_lines_table(entity))
    new_lines = filter_new_rows(valid_lines, tracking_table.read(), "line_id")
    stage_rows(warehouse, entity, new_lines, run_time)
    tracking_table.append(new_lines)


def stage_feed(
    warehouse: Warehouse,
    entity: Entity,
    batch_ids: Sequence[int] | None,
    run_time: datetime,
) -> DataFrame:
    """Idempotently stage an entity's valid lines and quarantine the rest. Return each line's status and fields."""
    lines = warehouse.read(FEED_LINES, batch_ids).filter(F.col("entity") == entity.name)
    parsed = materialize(parse_lines(lines, entity))
    is_valid = F.col("status") == "staged"
    run_concurrently(
        warehouse.spark,
        lambda: _stage_new_lines(warehouse, entity, parsed.filter(is_valid), run_time),
        lambda: insert_if_absent(
            warehouse.table(quarantine_table(entity)),
            parsed.filter(~is_valid),
            "line_id",
        ),
    )
    return parsed.select(
        "line_id",
        "row_batch_id",
        "status",
        *(field.name for field in _line_fields(entity)),
    )


def stage_product_feed(
    spark: SparkSession,
    location: str,
    *,
    batch_ids: Sequence[int] | None = None,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stage product feed lines: ``row_key|name|category|cost|price``."""
    return stage_feed(
        open_target(spark, location, target),
        PRODUCT,
        batch_ids,
        run_time_for(target, run_time),
    )


def stage_store_feed(
    spark: SparkSession,
    location: str,
    *,
    batch_ids: Sequence[int] | None = None,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stage store feed lines: ``row_key|name|city|location``."""
    return stage_feed(
        open_target(spark, location, target),
        STORE,
        batch_ids,
        run_time_for(target, run_time),
    )


def stage_sales_feed(
    spark: SparkSession,
    location: str,
    *,
    batch_ids: Sequence[int] | None = None,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stage sales feed lines: ``row_key|sale_date|receipt|store_key|product_key|units_sold``."""
    return stage_feed(
        open_target(spark, location, target),
        SALES,
        batch_ids,
        run_time_for(target, run_time),
    )


def stage_inventory_feed(
    spark: SparkSession,
    location: str,
    *,
    batch_ids: Sequence[int] | None = None,
    run_time: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stage inventory feed lines: ``row_key|store_key|product_key|in_stock``."""
    return stage_feed(
        open_target(spark, location, target),
        INVENTORY,
        batch_ids,
        run_time_for(target, run_time),
    )
