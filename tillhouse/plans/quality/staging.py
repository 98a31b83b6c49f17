"""Data quality checks to run on staged batches before publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of, join_matching_names
from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.parsing import parse_integer
from tillhouse.model.entities import (
    DIMENSIONS,
    ENTITIES,
    PRODUCT,
    PRODUCT_LOOKUP,
    SALES,
    STORE,
    Dimension,
    Entity,
    Fact,
)
from tillhouse.model.tables import FEED_LINES, STG_PRODUCT, STG_SALES
from tillhouse.operators.frames import union_all
from tillhouse.operators.quantiles import with_percentiles
from tillhouse.operators.rules import violates_any, repair
from tillhouse.plans.loading.dimensions import get_latest_rows
from tillhouse.plans.loading.resolve import flag_known_products, read_lookup_rows
from tillhouse.sources.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, location: str, *, batch_ids: Sequence[int] | None = None
) -> DataFrame:
    """Count the rows that fail validation in each staged batch of products, stores and sales."""
    warehouse = Warehouse(spark, location)
    staged_by_entity = {
        PRODUCT: warehouse.read(PRODUCT.staging, batch_ids),
        STORE: warehouse.read(STORE.staging, batch_ids),
        SALES: flag_known_products(warehouse.read(SALES.staging, batch_ids), warehouse),
    }
    flagged = union_all(
        df.select(
            F.lit(entity.staging.name).alias("table_name"),
            "row_batch_id",
            violates_any(*entity.rules).alias("bad"),
        )
        for entity, df in staged_by_entity.items()
    )
    return flagged.groupBy("table_name", "row_batch_id").agg(
        F.count("*").alias("staged"),
        F.count_if("bad").alias("bad_rows"),
        F.bool_or("bad").alias("has_errors"),
    )


def _required_staging_columns(entity: Entity) -> list[str]:
    staging_names = (
        {lookup.id_column: lookup.key_column for lookup in entity.links}
        if isinstance(entity, Fact)
        else {}
    )
    return [
        staging_names.get(field.name, field.name)
        for field in entity.table.payload
        if field.required
    ]


def _count_missing_values(staged: DataFrame, entity: Entity) -> DataFrame:
    null_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("staged"),
            F.count_if(F.isnull(column)).alias("nulls"),
            F.min(F.when(F.isnull(column), F.col("id"))).alias("first_staged_id"),
        )
        for column in _required_staging_columns(entity)
    ]
    batch_stats = staged.groupBy("row_batch_id").agg(
        F.array(*null_stats).alias("findings")
    )
    return batch_stats.select(
        F.lit(entity.staging.name).alias("table_name"),
        "row_batch_id",
        F.inline("findings"),
    )


def check_required_columns(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls per staged batch and required column, with the id of the first affected row."""
    warehouse = Warehouse(spark, location)
    return union_all(
        _count_missing_values(warehouse.read(entity.staging), entity)
        for entity in ENTITIES
    )


def check_unique_feed_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate business keys within a feed batch, with their total and distinct line counts.

    Malformed lines are included, and lines with a missing key count as duplicates of each other.
    """
    key_columns = ["entity", "row_batch_id", "row_key"]
    lines = (
        Warehouse(spark, location)
        .read(FEED_LINES)
        .filter(F.isnotnull("line"))
        .drop("received_at")
        .distinct()
    )
    keyed_lines = lines.withColumn(
        "row_key", F.nullif(F.substring_index("line", "|", 1), F.lit(""))
    )
    key_counts = keyed_lines.groupBy(key_columns).agg(
        F.count("*").alias("lines"),
        F.count_distinct("line").alias("variants"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    return key_counts.filter(F.col("lines") > 1)


def _preview_changes(warehouse: Warehouse, entity: Dimension) -> DataFrame:
    repair_flags = F.struct(
        *(violates_any(rule).alias(rule.column) for rule in entity.rules)
    )
    staged = repair(
        get_latest_rows(warehouse.read(entity.staging)).withColumn(
            "repaired", repair_flags
        ),
        entity.rules,
    )
    published = get_latest_rows(warehouse.read(entity.table))
    joined = staged.select(
        "row_key", "repaired", F.struct(*entity.attributes).alias("new")
    ).join(
        published.select("row_key", F.struct(*entity.attributes).alias("old")),
        "row_key",
        "full",
    )
    new, old = F.col("new"), F.col("old")
    is_matched = new.isNotNull() & old.isNotNull()
    change_flags = {
        column: is_matched & ~new[column].eqNullSafe(old[column])
        for column in entity.attributes
    }
    changed_columns = F.nullif(join_matching_names(change_flags), F.lit(""))
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "untouched")
        .when(changed_columns.isNotNull(), "update")
    )
    loses_value = any_of(
        change_flags[rule.column] & F.col("repaired")[rule.column]
        for rule in entity.rules
    )
    return joined.select(
        F.lit(entity.name).alias("entity"),
        "row_key",
        action.otherwise("same").alias("action"),
        changed_columns.alias("changed_columns"),
        loses_value.alias("loses_value"),
    )


def preview_dimension_changes(spark: SparkSession, location: str) -> DataFrame:
    """Preview the upsert action for each product and store: ``insert``, ``update``, ``same`` or ``untouched``.

    ``loses_value`` flags rows where a repair default (``n/a`` or 0) would overwrite a different published value.
    """
    warehouse = Warehouse(spark, location)
    return union_all(_preview_changes(warehouse, entity) for entity in DIMENSIONS)


def orphan_product_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find product keys in staged sales that are missing from the product dimension.

    Each key is reported with a summary of its staged sales and the first staged product batch that contains
    it, if any, for follow-up with the catalogue owner.
    """
    warehouse = Warehouse(spark, location)
    product_sales = warehouse.read(STG_SALES).groupBy("product_key")
    product_sales = product_sales.agg(
        F.count("*").alias("staged_rows"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units"),
        F.count_distinct("store_key").alias("stores"),
        F.min("sale_date").alias("first_sale_date"),
    )
    staged_products = warehouse.read(STG_PRODUCT).groupBy(
        parse_integer(F.col("row_key")).alias("product_key")
    )
    staged_products = staged_products.agg(
        F.min("row_batch_id").alias("arrives_in_batch")
    )
    known_keys = (
        read_lookup_rows(warehouse, PRODUCT_LOOKUP).select("product_key").distinct()
    )
    return product_sales.join(known_keys, "product_key", "left_anti").join(
        staged_products, "product_key", "left"
    )


def late_sales_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each store's sales ingestion lag in days, which shows how long daily totals can still change.

    A lag above one day counts as late. A negative lag indicates an incorrect clock.
    """
    dated_sales = (
        Warehouse(spark, location).read(STG_SALES).filter(F.isnotnull("sale_date"))
    )
    lag_counts = dated_sales.groupBy(
        "store_key", F.datediff(to_utc_date("row_created"), "sale_date").alias("lag")
    ).count()
    percentiles = {"median_lag": 50, "p95_lag": 95}
    return (
        with_percentiles(lag_counts, ["store_key"], "lag", percentiles)
        .groupBy("store_key")
        .agg(
            F.sum("count").alias("staged_rows"),
            F.sum(F.when(F.col("lag") > 1, F.col("count")).otherwise(0)).alias(
                "late_rows"
            ),
            F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias(
                "future_rows"
            ),
            *(F.min(name).alias(name) for name in percentiles),
            F.max("lag").alias("max_lag"),
        )
    )
