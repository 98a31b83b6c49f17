"""Stock level and inventory valuation reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_end, month_index, to_utc_date
from tillhouse.functions.money import total
from tillhouse.operators.frames import scalar_aggregate
from tillhouse.operators.merge import last_per_key
from tillhouse.plans.star import STORE_PRODUCT_KEY, StarSchema


def stock_level_report(star: StarSchema) -> DataFrame:
    """Build the sorted stock level report for the given star schema."""
    keys = ["store_name", "product_name"]
    totals = star.attach_to_totals(
        star.counts.groupBy(STORE_PRODUCT_KEY).agg(F.sum("in_stock").alias("in_stock")),
        *keys
    )
    return (
        totals.repartitionByRange(*keys)
        .groupBy(keys)
        .agg(F.sum("in_stock").alias("total_stock"))
        .orderBy(keys)
    )


def stock_levels(spark: SparkSession, location: str) -> DataFrame:
    """Sum all stock counts, grouped and sorted by store name and product name.

    Repeated counts are summed. For stock on hand, see :func:`current_stock_value`.
    """
    return stock_level_report(StarSchema(spark, location))


def current_stock_value(spark: SparkSession, location: str) -> DataFrame:
    """Compute stock on hand per store and category, valued at cost and at retail price.

    Only each product's latest count is used, and negative counts are treated as zero.
    """
    star = StarSchema(spark, location)
    on_hand = F.greatest("in_stock", F.lit(0))
    counts = star.attach_to_totals(
        star.latest_counts(), "store_name", "category", "cost", "price"
    )
    return counts.groupBy("store_id", "category", "store_name").agg(
        F.count("*").alias("products"),
        F.count_if(on_hand == 0).alias("out_of_stock"),
        F.sum(on_hand).alias("units"),
        total(on_hand * F.col("cost")).alias("cost_value"),
        total(on_hand * F.col("price")).alias("retail_value"),
    )


def month_end_stock(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly closing stock per store for accounting, carrying each count forward until the next.

    Counts are converted to deltas, aggregated per store and month, then accumulated into running totals.
    This avoids generating product-level rows for months without a count.
    """
    star = StarSchema(spark, location)
    counts = star.attach(star.counts, "cost").withColumn(
        "month", month_index(to_utc_date("row_created"))
    )
    monthly = last_per_key(
        counts.drop("row_key", "row_batch_id"),
        [*STORE_PRODUCT_KEY, "month"],
        ["row_created", "id"],
    )
    previous_stock = F.lag("in_stock").over(
        Window.partitionBy(STORE_PRODUCT_KEY).orderBy("month")
    )
    delta = F.col("in_stock").cast("bigint") - F.coalesce("before", F.lit(0))
    deltas = (
        monthly.withColumn("before", previous_stock)
        .groupBy("store_id", "month")
        .agg(
            F.count("*").alias("counted"),
            F.count_if(F.isnull("before")).alias("products"),
            F.sum(delta).alias("units"),
            total(delta * F.col("cost")).alias("cost_value"),
        )
    )
    window = Window.partitionBy("store_id").orderBy("month")
    levels = deltas.withColumns(
        {name: F.sum(name).over(window) for name in ("products", "units", "cost_value")}
    )
    levels = levels.withColumn(
        "until",
        F.coalesce(
            F.lead("month").over(window) - 1, scalar_aggregate(counts, F.max("month"))
        ),
    )
    forward_filled = levels.withColumn("shown", F.explode(F.sequence("month", "until")))
    counted_in_month = F.when(
        F.col("shown") == F.col("month"), F.col("counted")
    ).otherwise(0)
    return forward_filled.select(
        "store_id",
        month_end(F.col("shown")).alias("month_end"),
        "products",
        "units",
        "cost_value",
        (F.col("products") - counted_in_month).alias("carried_forward"),
    )
