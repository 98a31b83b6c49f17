"""Resolve the business keys of staged facts to dimension surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import join_matching_names
from tillhouse.functions.parsing import parse_integer
from tillhouse.model.entities import (
    DATE_LOOKUP,
    PRODUCT_LOOKUP,
    SALES,
    Fact,
    DimensionLookup,
)
from tillhouse.operators.skew import HotKeyDetector, skew_join
from tillhouse.sources.warehouse import Warehouse

_MIN_BATCH_ID = -(2**63)


def read_lookup_rows(warehouse: Warehouse, lookup: DimensionLookup) -> DataFrame:
    """Read the dimension with the lookup's key and id columns added, dropping rows with a null join key."""
    key = F.col("date") if lookup == DATE_LOOKUP else parse_integer(F.col("row_key"))
    lookup_columns = {
        lookup.key_column: key,
        lookup.id_column: F.col(lookup.table.primary_key),
    }
    return (
        warehouse.read(lookup.table)
        .withColumns(lookup_columns)
        .filter(F.isnotnull(lookup.key_column))
    )


def _join_dimension(
    staged: DataFrame, dim: DataFrame, lookup: DimensionLookup, detector: HotKeyDetector
) -> DataFrame:
    # Keys such as '7' and '07' parse to the same integer. The match is ambiguous, so the id stays null.
    members = dim.groupBy(lookup.key_column).agg(
        F.when(F.count("*") == 1, F.min(lookup.id_column)).alias(lookup.id_column),
        F.lit(True).alias("known"),
    )
    joined = skew_join(staged, members, lookup.key_column, "left", detector)
    return joined.select(
        *staged.columns,
        lookup.id_column,
        F.isnotnull("known").alias(f"{lookup.name}_known"),
    )


def _join_dimension_as_of_batch(
    staged: DataFrame,
    dim: DataFrame,
    lookup: DimensionLookup,
    detector: HotKeyDetector,
    key_batches: DataFrame,
) -> DataFrame:
    first_batches = key_batches.groupBy("row_key").agg(
        F.min("row_batch_id").alias("arrival")
    )
    with_arrival = dim.join(first_batches, "row_key", "left")
    with_arrival = with_arrival.withColumn(
        "arrival", F.coalesce("arrival", F.lit(_MIN_BATCH_ID))
    )
    # A key becomes known when its first row arrives and ambiguous when its second row arrives.
    arrival_rank = F.row_number().over(
        Window.partitionBy(lookup.key_column).orderBy("arrival", lookup.id_column)
    )
    members = (
        with_arrival.withColumn("place", arrival_rank)
        .filter(F.col("place") <= 2)
        .groupBy(lookup.key_column)
        .agg(
            F.min_by(lookup.id_column, "place").alias("first_id"),
            F.min("arrival").alias("known_from"),
            F.max(F.when(F.col("place") == 2, F.col("arrival"))).alias(
                "ambiguous_from"
            ),
        )
    )
    is_known = F.coalesce(F.col("row_batch_id") >= F.col("known_from"), F.lit(False))
    is_ambiguous = F.coalesce(
        F.col("row_batch_id") >= F.col("ambiguous_from"), F.lit(False)
    )
    return skew_join(staged, members, lookup.key_column, "left", detector).select(
        *staged.columns,
        F.when(is_known & ~is_ambiguous, F.col("first_id")).alias(lookup.id_column),
        is_known.alias(f"{lookup.name}_known"),
    )


def flag_known_products(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``product_id`` and the ``product_known`` flag used by the sales validation rules.

    If ``staged`` is a streaming DataFrame, hot keys are detected from the sales staging table instead.
    """
    staging = warehouse.table(SALES.staging)
    hot_key_source = (
        staging.read() if staged.isStreaming and staging.version() else staged
    )
    return _join_dimension(
        staged,
        read_lookup_rows(warehouse, PRODUCT_LOOKUP),
        PRODUCT_LOOKUP,
        HotKeyDetector(hot_key_source, PRODUCT_LOOKUP.key_column),
    )


def build_hot_key_detector(staged: DataFrame, entity: Fact) -> HotKeyDetector:
    """Build a single hot key detector for all join and grouping keys used to publish the staged rows."""
    return HotKeyDetector(
        staged, "row_key", *(lookup.key_column for lookup in entity.links)
    )


def resolve_foreign_keys(
    staged: DataFrame,
    entity: Fact,
    warehouse: Warehouse,
    detector: HotKeyDetector,
    key_batches: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add each lookup's id and ``<lookup>_known`` flag, plus rejection ``reasons`` (empty for valid rows).

    An id is set only when the key matches exactly one dimension row. ``key_batches`` maps a lookup name to
    the batches its business keys arrived in. When given, a fact ignores dimension rows from later batches.
    """
    resolved = staged
    for lookup in entity.links:
        dim = read_lookup_rows(warehouse, lookup)
        if key_batches and lookup.name in key_batches:
            resolved = _join_dimension_as_of_batch(
                resolved, dim, lookup, detector, key_batches[lookup.name]
            )
        else:
            resolved = _join_dimension(resolved, dim, lookup, detector)
    required = [
        ("row_key", "row_key"),
        *((lookup.name, lookup.id_column) for lookup in entity.links),
        *entity.required,
    ]
    return resolved.withColumn(
        "reasons",
        join_matching_names({reason: F.isnull(column) for reason, column in required}),
    )
