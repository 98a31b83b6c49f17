"""Product affinity analysis: which products are bought together.

A basket here is the set of products sold under one receipt number, excluding returns. Baskets of all
sizes are included; see :mod:`tillhouse.operators.cooccurrence` for how very large ones are handled efficiently.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import frequent_pairs, frequent_sets
from tillhouse.operators.frames import scalar
from tillhouse.operators.graph import symmetrize_edges, connected_components, page_rank
from tillhouse.operators.skew import skew_join
from tillhouse.plans.star import StarSchema
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch, materialize


def _basket_items(spark: SparkSession, location: str) -> DataFrame:
    sales = StarSchema(spark, location).sales.filter(F.col("units_sold") > 0)
    return sales.select(
        F.col("receipt").alias("basket"), F.col("product_id").alias("item")
    ).distinct()


class _BasketCounts(NamedTuple):
    """Basket counts: overall, per product, and per frequent pair along with the counts of its two products."""

    baskets: int
    products: DataFrame
    pairs: DataFrame


def _count_baskets(
    spark: SparkSession, location: str, min_baskets: int
) -> _BasketCounts:
    with Scratch(spark) as scratch:
        items = scratch.materialize(_basket_items(spark, location))
        basket_count, product_counts, pair_counts = run_concurrently(
            spark,
            lambda: scalar(items, F.count_distinct("basket")),
            lambda: materialize(items.groupBy("item").count()),
            lambda: frequent_pairs(items, min_baskets).toDF(
                "product_a", "product_b", "together"
            ),
        )
    for side in "ab":
        pair_counts = skew_join(
            pair_counts,
            product_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    return _BasketCounts(
        basket_count,
        product_counts,
        pair_counts.select(
            "product_a", "product_b", "together", "baskets_a", "baskets_b"
        ),
    )


def product_pair_affinity(
    spark: SparkSession, location: str, *, min_baskets: int = 3
) -> DataFrame:
    """Compute confidence and lift for frequent product pairs, for shelf placement and cross-selling.

    Confidence is the share of one product's baskets that also contain the other. A lift above 1 means
    that the two co-occur more often than they would if bought independently.
    """
    counts = _count_baskets(spark, location, min_baskets)
    confidence_ab, confidence_ba = (
        F.col("together") / F.col(f"baskets_{side}") for side in "ab"
    )
    lift = (
        F.col("together").cast("double")
        * counts.baskets
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return counts.pairs.withColumns(
        {"confidence_ab": confidence_ab, "confidence_ba": confidence_ba, "lift": lift}
    )


def product_families(
    spark: SparkSession, location: str, *, min_baskets: int = 3, min_percent: int = 10
) -> DataFrame:
    """Cluster the catalogue into families of products that are frequently bought together.

    Two products share an edge if they co-occur in at least ``min_percent`` of each one's baskets, which
    stops a ubiquitous item such as a carrier bag from connecting everything. A family is a connected
    component, identified by its lowest product id.
    """
    counts = _count_baskets(spark, location, min_baskets)
    is_strong_pair = 100 * F.col("together") >= min_percent * F.greatest(
        "baskets_a", "baskets_b"
    )
    edges = materialize(
        counts.pairs.filter(is_strong_pair).selectExpr(
            "product_a AS a", "product_b AS b"
        )
    )
    nodes = counts.products.select(F.col("item").alias("node"))
    degrees = symmetrize_edges(edges).groupBy("node").count()
    return (
        nodes.join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            F.col("node").alias("product_id"),
            F.coalesce("component", "node").alias("family_id"),
            F.coalesce("size", F.lit(1)).alias("family_size"),
            F.coalesce("count", F.lit(0)).alias("links"),
        )
    )


def product_centrality(
    spark: SparkSession,
    location: str,
    *,
    min_baskets: int = 2,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank products by PageRank on the co-occurrence graph. Delisting a top product would affect many others."""
    with Scratch(spark) as scratch:
        items = scratch.materialize(_basket_items(spark, location))
        edges = frequent_pairs(items, min_baskets).toDF("a", "b", "weight")
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "product_id")


def frequent_itemsets(
    spark: SparkSession,
    location: str,
    *,
    min_baskets: int = 5,
    one_in: int = 50_000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` products, as candidates for bundles.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least ``1 / one_in``.
    """
    with Scratch(spark) as scratch:
        items = scratch.materialize(_basket_items(spark, location))
        basket_count = scalar(items, F.count_distinct("basket"))
        itemsets = frequent_sets(
            items, max(min_baskets, math.ceil(basket_count / one_in)), max_size
        )
    return itemsets.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("items"),
        F.size("items").alias("item_count"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )
