"""Approximate analytics jobs. Each scans all sales but shuffles only bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total_turnover
from tillhouse.model.tables import FACT_SALES, STG_SALES, derived_table
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.minhash import estimate_jaccard, signatures
from tillhouse.operators.pairs import tiled_pairs
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, open_target

PUBLISHED_KEY_FILTER = derived_table(
    "published_key_filter", {"word": "bigint", "bits": "bigint"}
)

PERCENTS = (10, 25, 50, 75, 90, 99)

_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 5000
_MAX_EXACT_DOUBLE = 10**13
_COUNTERS_PER_YEAR = 16384
_SIGNATURE_BINS = 4096
_SIGNATURES_PER_TILE = 16


def approx_distinct_baskets(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct receipts and products per store-month, store, month and overall, with about 1% error.

    Distinct counts are not additive, but HyperLogLog sketches can be merged, so only the finest
    grain (store and month) scans the sales.
    """
    sales = (
        StarSchema(spark, location)
        .sales_with("year_month")
        .filter(F.isnotnull("year_month"))
    )
    # Hash receipts first because the sketch ignores empty strings.
    sketches = sales.groupBy("store_id", "year_month").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg(F.xxhash64("receipt"), _HLL_PRECISION).alias("baskets"),
        F.hll_sketch_agg("product_id", _HLL_PRECISION).alias("products"),
    )
    level = F.lit(["store_month", "store", "month", "all"])[F.grouping_id().cast("int")]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("baskets", "products")
    ]
    levels = sketches.cube("store_id", "year_month").agg(
        level.alias("level"), F.sum("lines").alias("lines"), *estimates
    )
    return levels.select("level", *sketches.columns)


def approx_basket_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate basket amount percentiles per store and overall (null ``store_id``).

    Each percentile is an actual basket amount whose rank is within 0.02% of the requested rank.
    """
    baskets = (
        StarSchema(spark, location)
        .sales_with("price")
        .groupBy("store_id", "receipt")
        .agg(total_turnover())
    )
    amounts = F.percentile_approx(
        "turnover", [percent / 100 for percent in PERCENTS], _QUANTILE_ACCURACY
    )
    stores = baskets.rollup("store_id").agg(
        F.count("*").alias("baskets"), amounts.alias("amounts")
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(PERCENTS)), "amounts")).alias(
        "percent", "amount"
    )

    # The sketch stores doubles, which lose precision beyond 15 digits, so look up the exact value of larger amounts.
    large_baskets = baskets.filter(F.abs("turnover") >= _MAX_EXACT_DOUBLE).withColumn(
        "rounded", F.col("turnover").cast("double")
    )
    exact_amounts = large_baskets.groupingSets(
        [["store_id", "rounded"], ["rounded"]], "store_id", "rounded"
    ).agg(F.min("turnover"))
    exact_amounts = exact_amounts.toDF("real_store_id", "rounded", "real_amount")
    join_condition = F.col("store_id").eqNullSafe(F.col("real_store_id")) & (
        F.col("amount").cast("double") == F.col("rounded")
    )
    estimates = stores.select("*", by_percent).join(
        exact_amounts, join_condition, "left"
    )
    return estimates.select(
        "store_id",
        "percent",
        "baskets",
        F.coalesce("real_amount", "amount").alias("amount"),
    )


def approx_best_sellers(
    spark: SparkSession, location: str, *, one_in: int = 500
) -> DataFrame:
    """Return the products that account for at least ``1 / one_in`` of a year's sales lines.

    Products are first hashed into a fixed number of counters, each an upper bound on the count of
    any of its products (Fang et al., 1998). Only products whose counter meets the threshold are then
    counted exactly. The long tail is never shuffled, and there are no false negatives.
    """
    lines = (
        StarSchema(spark, location)
        .sales_with("year")
        .filter((F.col("units_sold") > 0) & F.isnotnull("year"))
    )
    lines = lines.withColumn(
        "counter", F.pmod(F.xxhash64("product_id"), F.lit(_COUNTERS_PER_YEAR))
    )
    is_frequent = one_in * F.col("lines") >= F.col("year_lines")
    counters = lines.groupBy("year", "counter").agg(F.count("*").alias("lines"))
    frequent_counters = counters.withColumn(
        "year_lines", F.sum("lines").over(Window.partitionBy("year"))
    ).filter(is_frequent)
    # Safe to broadcast: at most ``one_in`` counters per year meet the threshold, regardless of sales volume.
    candidates = lines.join(
        F.broadcast(frequent_counters.drop("lines")), ["year", "counter"]
    )
    product_counts = candidates.groupBy("year", "product_id", "year_lines").agg(
        F.count("*").alias("lines")
    )
    return product_counts.filter(is_frequent).select(
        "year", "product_id", "lines", "year_lines"
    )


def approx_store_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the Jaccard similarity of the products sold by each pair of stores, to within about 0.01.

    MinHash signatures keep the cost of a comparison independent of the number of products.
    """
    sales = (
        StarSchema(spark, location)
        .sales.filter(F.col("units_sold") > 0)
        .withColumnRenamed("store_id", "store")
    )
    store_signatures = materialize(
        signatures(sales, "store", "product_id", _SIGNATURE_BINS).withColumn(
            "chain", F.lit(0)
        )
    )
    pairs = tiled_pairs(store_signatures, ["chain"], "store", _SIGNATURES_PER_TILE)
    return pairs.select(
        "store_a",
        "store_b",
        estimate_jaccard(F.col("signature_a"), F.col("signature_b")).alias("overlap"),
    )


def build_published_key_filter(warehouse: Warehouse) -> None:
    """Build and store a Bloom filter of the published sales keys, using about three bytes per key."""
    sales = warehouse.read(FACT_SALES)
    bloom_filter = BloomFilter.of(
        sales.filter(F.isnotnull("row_key")), ["row_key"], sales.count()
    )
    warehouse.table(PUBLISHED_KEY_FILTER).overwrite(
        bloom_filter.words, word_count=bloom_filter.word_count
    )


def flag_maybe_published(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add a ``maybe_published`` column by checking ``row_key`` against the stored Bloom filter only."""
    filter_table = warehouse.table(PUBLISHED_KEY_FILTER)
    return BloomFilter(filter_table.read(), filter_table.note("word_count")).flag(
        df, ["row_key"], "maybe_published"
    )


def screen_published_keys(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Build and store a Bloom filter, then use it to flag staged sales that may already be published.

    There are no false negatives, and the false positive rate is about 1%.
    """
    warehouse = open_target(spark, location, target)
    build_published_key_filter(warehouse)
    staged = warehouse.read(STG_SALES).filter(F.isnotnull("row_key"))
    return flag_maybe_published(
        warehouse,
        staged.select(F.col("id").alias("staged_id"), "row_key", "row_batch_id"),
    )
