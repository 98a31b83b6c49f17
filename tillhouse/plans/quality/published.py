"""Audits of the published tables and the error log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_integer
from tillhouse.functions.text import is_informative, normalize_text
from tillhouse.model.entities import (
    FACTS,
    PRODUCT_LOOKUP,
    STORE_LOOKUP,
    Fact,
    DimensionLookup,
)
from tillhouse.model.tables import DIM_PRODUCT, ERROR_LOG, FACT_SALES, WAREHOUSE_TABLES
from tillhouse.operators.constraints import count_violations
from tillhouse.operators.frames import union_all
from tillhouse.operators.pairs import tiled_pairs
from tillhouse.operators.skew import skew_join, with_group_aggregates
from tillhouse.operators.typos import one_edit_pairs
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def check_table_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of the declared key, not-null and text length constraints in the ten warehouse tables."""
    warehouse = Warehouse(spark, location)
    return union_all(
        count_violations(warehouse.read(spec), spec) for spec in WAREHOUSE_TABLES
    )


def _find_key_problems(warehouse: Warehouse, lookup: DimensionLookup) -> DataFrame:
    dim_keys = warehouse.read(lookup.table).select(
        "id", "row_key", parse_integer(F.col("row_key")).alias("key_value")
    )
    fact_keys = union_all(
        warehouse.read(fact.staging).select(F.col(lookup.key_column).alias("key_value"))
        for fact in FACTS
    )
    collisions = (
        dim_keys.unionByName(fact_keys, allowMissingColumns=True)
        .groupBy("key_value")
        .agg(
            F.count("id").alias("holders"),
            F.count_if(F.isnull("id")).alias("blocked_rows"),
        )
        .filter(F.col("holders") > 1)
    )
    problem = F.when(F.isnull("key_value"), "not_integer").when(
        F.isnotnull("holders"), "collision"
    )
    return (
        skew_join(dim_keys, collisions, "key_value", "left")
        .filter(problem.isNotNull())
        .select(
            F.lit(lookup.name).alias("entity"),
            "id",
            "row_key",
            problem.alias("problem"),
            "key_value",
            F.coalesce("blocked_rows", F.lit(0)).alias("blocked_rows"),
        )
    )


def check_dimension_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find products and stores with unresolvable business keys and count the staged fact rows they block.

    The problem is either ``not_integer`` or a ``collision`` with another key that parses to the same integer.
    """
    warehouse = Warehouse(spark, location)
    return union_all(
        _find_key_problems(warehouse, lookup)
        for lookup in (PRODUCT_LOOKUP, STORE_LOOKUP)
    )


def _referenced_ids(warehouse: Warehouse, fact: Fact) -> DataFrame:
    facts = warehouse.read(fact.table).withColumnRenamed(fact.quantity, "quantity")
    id_columns = [lookup.id_column for lookup in fact.links]
    foreign_keys = facts.unpivot(
        ["quantity", "row_batch_id"], id_columns, "column_name", "missing_value"
    )
    return foreign_keys.groupBy(
        F.lit(fact.table.name).alias("table_name"), "column_name", "missing_value"
    ).agg(
        F.count("*").alias("fact_rows"),
        F.sum("quantity").alias("quantity"),
        F.min("row_batch_id").alias("first_batch_id"),
        F.max("row_batch_id").alias("last_batch_id"),
    )


def _dimension_ids(warehouse: Warehouse, lookup: DimensionLookup) -> DataFrame:
    ids = warehouse.read(lookup.table).select(
        F.lit(lookup.id_column), lookup.table.primary_key
    )
    return ids.toDF("column_name", "missing_value")


def check_fact_references(spark: SparkSession, location: str) -> DataFrame:
    """Find orphaned store, product and date foreign keys in the fact tables. Reports drop these facts.

    Each fact table is scanned once and aggregated to its distinct ids before the join.
    """
    warehouse = Warehouse(spark, location)
    lookups = dict.fromkeys(lookup for fact in FACTS for lookup in fact.links)
    dim_ids = union_all(_dimension_ids(warehouse, lookup) for lookup in lookups)
    referenced_ids = union_all(_referenced_ids(warehouse, fact) for fact in FACTS)
    return referenced_ids.join(dim_ids, dim_ids.columns, "left_anti").select(
        referenced_ids.columns
    )


def double_loaded_sales(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate sales that a later batch published under a different key, each with its original row.

    Identical lines within one batch are valid: a product can be scanned twice.
    """
    payload_columns = [field.name for field in FACT_SALES.payload]
    sales = Warehouse(spark, location).read(FACT_SALES)
    with_original = with_group_aggregates(
        sales, payload_columns, {"original": F.min(F.struct("row_batch_id", "id"))}
    )
    return with_original.filter(
        F.col("row_batch_id") > F.col("original.row_batch_id")
    ).select(
        "id",
        "row_key",
        "row_batch_id",
        "units_sold",
        F.col("original.id").alias("original_id"),
        F.col("original.row_batch_id").alias("original_batch_id"),
    )


def error_log_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the error log per table, column and batch.

    Reports distinct invalid rows, duplicate entries from reruns and the previous logged batch's invalid row count.
    """
    rule_key = ["ref_table", "ref_column"]
    batch_id = F.col("ref_row_batch_id")
    counts = (
        Warehouse(spark, location)
        .read(ERROR_LOG)
        .groupBy(*rule_key, batch_id)
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("ref_id").alias("faulty_rows"),
            (F.count("ref_id") - F.count_distinct("ref_id")).alias("repeats"),
        )
    )
    previous_count = F.lag("faulty_rows").over(
        Window.partitionBy(*rule_key, batch_id.isNull()).orderBy(batch_id)
    )
    return counts.withColumn("previous_faulty_rows", previous_count)


def similar_product_names(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of product names that differ only in case and spacing (distance 0) or by one edit (distance 1).

    Reports group by name, so each pair may split a single product across two rows.
    """
    name_counts = (
        Warehouse(spark, location)
        .read(DIM_PRODUCT)
        .groupBy("name")
        .agg(F.count("*").alias("products"))
    )
    normalized = name_counts.select(
        normalize_text(F.col("name")).alias("text"),
        F.struct("name", "products").alias("entry"),
    )
    names = materialize(normalized.filter(is_informative(F.col("text"))))

    exact_matches = tiled_pairs(names, ["text"], "entry").select(
        "entry_a", "entry_b", F.lit(0).alias("distance")
    )
    fuzzy_matches = one_edit_pairs(names.select("text").distinct())
    for side in "ab":
        fuzzy_matches = skew_join(
            names.toDF(f"text_{side}", f"entry_{side}"), fuzzy_matches, f"text_{side}"
        )
    first = F.least("entry_a", "entry_b")
    second = F.greatest("entry_a", "entry_b")
    return exact_matches.unionByName(
        fuzzy_matches.select("entry_a", "entry_b", F.lit(1).alias("distance"))
    ).select(
        first["name"].alias("name_a"),
        second["name"].alias("name_b"),
        "distance",
        first["products"].alias("products_a"),
        second["products"].alias("products_b"),
    )
