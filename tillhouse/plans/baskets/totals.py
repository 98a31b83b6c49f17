"""Basket amounts and sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import MEAN_TYPE, decimal_divide, total, total_turnover
from tillhouse.model.tables import derived_table
from tillhouse.operators.quantiles import histogram_medians
from tillhouse.operators.sizes import summary_tasks
from tillhouse.operators.skew import HotKeyDetector, aggregate_by_key
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import open_target

BASKET_SAMPLE = derived_table(
    "basket_sample",
    {
        "id": "bigint",
        "receipt": "string",
        "date_key": "bigint",
        "store_id": "bigint",
        "product_id": "bigint",
        "units_sold": "smallint",
        "weight": "int",
    },
)


def _aggregate_by_receipt(sales: DataFrame) -> DataFrame:
    return sales.groupBy("receipt").agg(
        total_turnover().alias("basket_turnover"),
        F.sum("units_sold").alias("total_items"),
        F.count_distinct("product_id").alias("unique_products_in_basket"),
    )


def receipt_totals(star: StarSchema) -> DataFrame:
    """Return turnover, item count and distinct product count per receipt number."""
    detector = HotKeyDetector(star.sales, "receipt")
    return aggregate_by_key(
        star.sales_with("price"),
        "receipt",
        _aggregate_by_receipt,
        summary_tasks(star.sales),
        detector,
    )


def average_basket(baskets: DataFrame, exact_items: bool = False) -> DataFrame:
    """Aggregate the output of :func:`receipt_totals` into a single row of averages."""
    price_per_item = decimal_divide(F.col("basket_turnover"), F.col("total_items"))
    truncated_avg_items = F.expr("sum(total_items) div count(*)")
    avg_items = (
        decimal_divide(F.sum("total_items"), F.count("*"))
        if exact_items
        else truncated_avg_items
    )
    return baskets.withColumn("price_per_item", price_per_item).agg(
        decimal_divide(F.sum("basket_turnover"), F.count("*")).alias("avg_turnover"),
        decimal_divide(F.sum("price_per_item"), F.count("price_per_item")).alias(
            "avg_price_per_item"
        ),
        avg_items.alias("avg_items_per_basket"),
    )


def basket_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return turnover, item count and distinct product count per receipt number, across all stores and days."""
    return receipt_totals(StarSchema(spark, location))


def basket_averages(
    spark: SparkSession, location: str, *, exact_items: bool = False
) -> DataFrame:
    """Return the average basket amount, price per item and item count.

    The price per item is the unweighted mean of the per-basket ratios, so large and small baskets count
    equally. Baskets whose items net to zero are excluded from that mean only. The average item count
    is truncated to an integer unless ``exact_items`` is set.
    """
    return average_basket(receipt_totals(StarSchema(spark, location)), exact_items)


def basket_trends(spark: SparkSession, location: str) -> DataFrame:
    """Return the basket count, mean and median amount, and mean size per store and month.

    Baskets are keyed by store, day and receipt number, so reused receipt numbers are not merged.
    """
    group_cols = ["store_id", "month_start"]
    grouped_sales = (
        StarSchema(spark, location)
        .dated_sales("price")
        .groupBy("store_id", "day", "receipt")
    )
    baskets = grouped_sales.agg(
        total_turnover().alias("amount"),
        F.sum("units_sold").alias("items"),
        (F.min("product_id") == F.max("product_id")).alias("single"),
    )
    by_amount = baskets.groupBy(
        "store_id", month_start("day").alias("month_start"), "amount"
    )
    histogram = materialize(
        by_amount.agg(
            F.count("*").alias("count"),
            F.sum("items").alias("items"),
            F.count_if("single").alias("singles"),
        )
    )
    basket_count = F.sum("count")
    means = histogram.groupBy(group_cols).agg(
        basket_count.alias("baskets"),
        decimal_divide(total(F.col("amount") * F.col("count")), basket_count).alias(
            "avg_amount"
        ),
        decimal_divide(F.sum("items"), basket_count).alias("avg_items"),
        F.sum("singles").alias("single_product_baskets"),
    )
    median = F.col("median").cast(MEAN_TYPE).alias("median_amount")
    trends = means.join(histogram_medians(histogram, group_cols, "amount"), group_cols)
    return trends.select(
        *group_cols,
        "baskets",
        "avg_amount",
        median,
        "avg_items",
        "single_product_baskets"
    )


def sample_baskets(
    spark: SparkSession,
    location: str,
    *,
    one_in: int = 10,
    seed: int = 1,
    target: str | None = None
) -> DataFrame:
    """Write and return a sample of whole receipts, with a sampling ``weight`` on each line for scaling up totals.

    Receipts are selected by a hash of the seed and receipt number, so the selection is stable as the
    table grows and needs no shuffle.
    """
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), "receipt"), F.lit(one_in)) == 0
    sample_table = open_target(spark, location, target).table(BASKET_SAMPLE)
    sample_table.overwrite(
        StarSchema(spark, location)
        .sales.filter(is_sampled)
        .withColumn("weight", F.lit(one_in))
    )
    return sample_table.read()
