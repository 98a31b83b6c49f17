"""Recommend products to add to each store's assortment.

Stores are clustered into peer groups by the products they sell, and each group ranks all products.
For a store that sells n products, the top k new ones are within the first n + k of its group's ranking.
This gives the exact top k without scoring every store-product pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import scalar_aggregate
from tillhouse.operators.numbering import running_totals
from tillhouse.operators.skew import skew_join
from tillhouse.plans.models.segments import cluster_stores
from tillhouse.plans.star import STORE_PRODUCT_KEY, StarSchema
from tillhouse.sources.scratch import materialize

_PEER_GROUPS = 4
_ASSORTMENT_DIMENSIONS = 512
_HALF_LIFE_DAYS = 365
# Prior weight, in stores, for shrinking a peer group's product affinity toward the chain-wide mean.
_PRIOR_STORES = 5
_RANKS_PER_PAGE = 256


def _sales_history(star: StarSchema, held_out_days: int) -> DataFrame:
    """Compute pre-holdout ``lines`` and ``liking`` (affinity), plus ``sold_later``, per store and product."""
    sales = star.dated_sales().filter(F.col("units_sold") > 0)
    with_age = sales.withColumn(
        "age", F.datediff(scalar_aggregate(sales, F.max("day")), "day") - held_out_days
    )
    age = F.when(F.col("age") >= 0, F.col("age"))
    affinity = F.log1p(F.count(age)) * F.pow(F.lit(0.5), F.min(age) / _HALF_LIFE_DAYS)
    return with_age.groupBy(STORE_PRODUCT_KEY).agg(
        F.count(age).alias("lines"),
        # Use decimals so that sums are order-independent and tied scores compare exactly equal.
        affinity.cast("decimal(8,6)").alias("liking"),
        F.bool_or(age.isNull()).alias("sold_later"),
    )


def _cluster_peer_stores(assortments: DataFrame) -> DataFrame:
    """Assign each store a ``cluster``, using feature hashing on the products it sells."""
    dimension = (
        F.pmod(F.xxhash64("product_id"), F.lit(_ASSORTMENT_DIMENSIONS)) + 1
    ).alias("dimension")
    line_counts = assortments.groupBy("store_id", dimension).agg(
        F.sum("lines").alias("lines")
    )
    return cluster_stores(line_counts, _ASSORTMENT_DIMENSIONS, _PEER_GROUPS).drop(
        "distance"
    )


def _rank_products(assortments: DataFrame, peers: DataFrame) -> DataFrame:
    """Rank all products by ``score`` within each cluster and assign each a ``page`` of that ranking."""
    cluster_sizes = dict(peers.groupBy("cluster").count().collect())
    chain_affinity = F.sum("liking").cast("double") / max(
        sum(cluster_sizes.values()), 1
    )

    def smoothed_score(cluster: int) -> Column:
        cluster_affinity = F.sum(
            F.when(F.col("cluster") == cluster, F.col("liking")).otherwise(0)
        )
        return (cluster_affinity + _PRIOR_STORES * chain_affinity) / (
            cluster_sizes.get(cluster, 0) + _PRIOR_STORES
        )

    scores = F.array(*map(smoothed_score, range(_PEER_GROUPS))).alias("scores")
    products = (
        skew_join(assortments, peers, "store_id").groupBy("product_id").agg(scores)
    )
    scored = products.select(
        "product_id", F.posexplode("scores").alias("cluster", "score")
    )
    ranked, totals = running_totals(
        scored, ["cluster", F.desc("score"), "product_id"], {"place": F.lit(1)}
    )
    product_count = max(totals["place"] // _PEER_GROUPS, 1)
    return ranked.withColumn(
        "page", F.floor((F.col("place") - 1) % product_count / _RANKS_PER_PAGE)
    )


def recommend_store_products(
    spark: SparkSession, location: str, *, top: int = 10, held_out_days: int = 91
) -> DataFrame:
    """Recommend products that each store has never sold but that sell well in stores with a similar assortment.

    The last ``held_out_days`` are excluded from training. ``sold_later`` indicates whether the store
    sold the recommended product during that holdout period.
    """
    history = materialize(_sales_history(StarSchema(spark, location), held_out_days))
    assortments = history.filter(F.col("lines") > 0)
    peers = _cluster_peer_stores(assortments)

    pages = F.sequence(F.lit(0), F.floor((F.col("count") + top - 1) / _RANKS_PER_PAGE))
    stores = assortments.groupBy("store_id").count().join(peers, "store_id")
    candidates = stores.withColumn("page", F.explode(pages)).join(
        _rank_products(assortments, peers), ["cluster", "page"]
    )
    candidates = candidates.join(history, STORE_PRODUCT_KEY, "left").fillna(
        {"lines": 0, "sold_later": False}
    )
    position = F.row_number().over(
        Window.partitionBy("store_id").orderBy(F.desc("score"), "product_id")
    )
    top_k = (
        candidates.filter(F.col("lines") == 0)
        .withColumn("position", position)
        .filter(F.col("position") <= top)
    )
    return top_k.select("store_id", "position", "product_id", "score", "sold_later")
