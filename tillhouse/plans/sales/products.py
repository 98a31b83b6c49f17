"""Product rankings, ABC classification and return rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import TOTAL_TYPE, safe_divide, total
from tillhouse.operators.numbering import running_totals
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import Scratch


def top_products_per_store(
    spark: SparkSession, location: str, *, top: int = 10
) -> DataFrame:
    """Return the top products by turnover per store and year, with their share of the store's turnover.

    Ties are broken by the lowest product id.
    """
    star = StarSchema(spark, location)
    store_year_key = ["store_id", "year"]
    product_sales = star.dated_sales().groupBy(
        "store_id", F.year("day").alias("year"), "product_id"
    )
    product_sales = star.attach_to_totals(
        product_sales.agg(F.sum("units_sold").alias("units")), "price"
    )
    product_sales = product_sales.withColumn(
        "turnover", (F.col("units") * F.col("price")).cast(TOTAL_TYPE)
    )
    # Aggregate the totals separately. With only a rank in the window, Spark applies the top-N limit
    # in each task before the shuffle, so no task has to hold all of a store's rows.
    totals = product_sales.groupBy(store_year_key).agg(
        total("turnover").alias("store_turnover")
    )
    rank = F.row_number().over(
        Window.partitionBy(store_year_key).orderBy(F.desc("turnover"), "product_id")
    )
    top_products = (
        product_sales.withColumn("position", rank)
        .filter(F.col("position") <= top)
        .join(totals, store_year_key)
    )
    share = safe_divide(F.col("turnover"), F.col("store_turnover")).alias("share")
    with_names = star.attach_to_totals(top_products, "product_name")
    return with_names.select(
        *store_year_key,
        "position",
        "product_id",
        "product_name",
        "units",
        "turnover",
        share
    )


def abc_product_classes(
    spark: SparkSession, location: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each product as A, B or C by cumulative share of turnover.

    A product is A if higher-ranked products make up less than ``a_percent`` of the total, otherwise B if
    they make up less than ``b_percent``. Products without positive turnover are C and have a null position.
    """
    star = StarSchema(spark, location)
    product_units = star.sales.groupBy("product_id").agg(
        F.sum("units_sold").alias("units")
    )
    turnover = (F.coalesce("units", F.lit(0)) * F.col("price")).cast(TOTAL_TYPE)
    products = star.products.join(product_units, "product_id", "left").select(
        "product_id", turnover.alias("turnover")
    )

    is_positive = F.col("turnover") > 0
    measures = {
        "position": F.lit(1),
        "cumulative": F.when(is_positive, F.col("turnover")),
    }
    with Scratch(spark) as scratch:
        ranked, totals = running_totals(
            scratch.materialize(products), [F.desc("turnover"), "product_id"], measures
        )
    grand_total = F.lit(str(totals["cumulative"])).cast(TOTAL_TYPE)
    prior_total_x100 = 100 * (F.col("cumulative") - F.col("turnover"))
    abc_class = F.when(
        is_positive & (prior_total_x100 < a_percent * grand_total), "A"
    ).when(is_positive & (prior_total_x100 < b_percent * grand_total), "B")
    return ranked.select(
        "product_id",
        "turnover",
        F.when(is_positive, F.col("position")).alias("position"),
        F.when(is_positive, safe_divide(F.col("cumulative"), grand_total)).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def return_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute return rates and refund amounts per category and month.

    A product's lines on one receipt are netted first, so a line voided at the till doesn't count as a return.
    """
    star = StarSchema(spark, location)
    grouped_lines = star.dated_sales().groupBy(
        "receipt", "store_id", "day", "product_id"
    )
    net_units = grouped_lines.agg(F.sum("units_sold").alias("net"))
    product_totals = net_units.groupBy(
        "product_id", month_start("day").alias("month_start")
    ).agg(
        F.sum(F.greatest("net", F.lit(0))).alias("sold"),
        F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("returned"),
    )
    priced_totals = star.attach_to_totals(product_totals, "category", "price")
    category_totals = priced_totals.groupBy("category", "month_start").agg(
        F.sum("sold").alias("sold_units"),
        F.sum("returned").alias("returned_units"),
        total(F.col("returned") * F.col("price")).alias("refunds"),
    )
    return category_totals.withColumn(
        "return_rate", safe_divide(F.col("returned_units"), F.col("sold_units"))
    )
