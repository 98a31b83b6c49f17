"""Deduplicate the product dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_integer
from tillhouse.functions.text import trim_and_lower, is_informative
from tillhouse.model.tables import (
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SALES,
    derived_table,
)
from tillhouse.operators.frames import distinct_values, union_all
from tillhouse.operators.graph import connected_components
from tillhouse.operators.skew import skew_join, with_group_aggregates
from tillhouse.session import run_concurrently
from tillhouse.sources.inserts import insert_if_absent
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import open_target

PRODUCT_MERGES = derived_table(
    "product_merges", {"product_id": "bigint", "survivor_id": "bigint"}
)


def build_duplicate_edges(products: DataFrame) -> DataFrame:
    """Build edges between products whose keys parse to the same integer or that share a category and name.

    Each product links only to the lowest id in its match group, so the edge count stays linear in the row count.
    """
    normalized = products.withColumns(
        {
            "number": parse_integer(F.col("row_key")),
            "name": trim_and_lower(F.col("name")),
        }
    )
    filters_by_match_key = {
        ("number",): F.isnotnull("number"),
        ("category", "name"): F.isnotnull("category") & is_informative(F.col("name")),
    }
    return union_all(
        with_group_aggregates(
            normalized.filter(condition), key, {"b": F.min("id")}
        ).select(F.col("id").alias("a"), "b")
        for key, condition in filters_by_match_key.items()
    )


def _remap_product_ids(facts: Table, merges: DataFrame) -> None:
    if batch_ids := distinct_values(
        skew_join(facts.read(), merges, "product_id", "left_semi"), "row_batch_id"
    ):
        mapped = skew_join(facts.read(batch_ids), merges, "product_id", "left")
        facts.replace_partitions(
            batch_ids,
            mapped.withColumn("product_id", F.coalesce("survivor_id", "product_id")),
        )


def merge_duplicate_products(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Merge each connected group of duplicate products into its lowest id and remap the group's facts.

    The id mapping is written first and the dimension last, so facts never reference a missing product
    and an interrupted run can be retried. Return every group member with the number of fact rows
    reassigned from it.
    """
    warehouse = open_target(spark, location, target)
    dimension = warehouse.table(DIM_PRODUCT)
    products = dimension.read()
    groups = connected_components(build_duplicate_edges(products)).toDF(
        "product_id", "survivor_id", "group_size"
    )
    merges = groups.filter(F.col("product_id") != F.col("survivor_id")).drop(
        "group_size"
    )

    fact_tables = {
        "sales_moved": warehouse.table(FACT_SALES),
        "counts_moved": warehouse.table(FACT_INVENTORY),
    }
    report = groups
    for column, table in fact_tables.items():
        to_remap = skew_join(table.read(), merges, "product_id", "left_semi")
        report = report.join(
            to_remap.groupBy("product_id").agg(F.count("*").alias(column)),
            "product_id",
            "left",
        )

    insert_if_absent(warehouse.table(PRODUCT_MERGES), merges, "product_id")
    run_concurrently(
        spark,
        *(partial(_remap_product_ids, table, merges) for table in fact_tables.values()),
    )
    survivors = products.join(merges, F.col("id") == F.col("product_id"), "left_anti")
    dimension.overwrite(survivors, last_id=dimension.last_id())
    return report.fillna(0, subset=list(fact_tables))
