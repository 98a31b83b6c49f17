"""Inventory turnover and gross margin return on inventory investment (GMROI)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.money import total_costs, safe_divide, total, total_turnover
from tillhouse.operators.frames import scalar_aggregate
from tillhouse.operators.merge import last_per_key
from tillhouse.plans.star import STORE_PRODUCT_KEY, StarSchema

DAYS_PER_YEAR = 365


def _stock_days(counts: DataFrame, last_day: Column) -> DataFrame:
    """Multiply each count by the days it was in effect in each year, without exploding to daily rows."""
    until = F.coalesce(
        F.lead("day").over(Window.partitionBy(STORE_PRODUCT_KEY).orderBy("day")),
        F.date_add(last_day, 1),
    )
    years = F.explode(F.sequence(F.year("day"), F.year(F.date_sub("until", 1))))
    year_start, next_year_start = (
        F.make_date(F.col("year") + offset, F.lit(1), F.lit(1)) for offset in (0, 1)
    )
    days = F.datediff(F.least("until", next_year_start), F.greatest("day", year_start))
    stock_days = (F.greatest("in_stock", F.lit(0)).cast("bigint") * days).alias(
        "stock_days"
    )
    return (
        counts.withColumn("until", until)
        .withColumn("year", years)
        .select(*STORE_PRODUCT_KEY, "year", stock_days)
    )


def stock_turns(spark: SparkSession, location: str) -> DataFrame:
    """Compute annualized inventory turns and GMROI per store, category and year.

    ``value_days`` sums daily stock value at cost from a product's first count in the store to the chain's
    last count. Each count is carried forward until the next, and only sales in that date range are included.
    """
    star = StarSchema(spark, location)
    counts = star.counts.select(
        *STORE_PRODUCT_KEY, to_utc_date("row_created").alias("day"), "id", "in_stock"
    )
    last_day = scalar_aggregate(counts, F.max("day"))
    stock_days = _stock_days(
        last_per_key(counts, [*STORE_PRODUCT_KEY, "day"], ["id"]), last_day
    )

    first_counts = counts.groupBy(STORE_PRODUCT_KEY).agg(
        F.min("day").alias("first_day")
    )
    daily = (
        star.dated_sales()
        .groupBy(*STORE_PRODUCT_KEY, "day")
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    period_sales = daily.join(first_counts, STORE_PRODUCT_KEY).filter(
        F.col("day").between(F.col("first_day"), last_day)
    )
    combined = stock_days.unionByName(
        period_sales.withColumn("year", F.year("day")), allowMissingColumns=True
    ).fillna(0)
    sums = [F.sum(name).alias(name) for name in ("stock_days", "units_sold")]
    yearly = combined.groupBy(*STORE_PRODUCT_KEY, "year").agg(*sums)

    grouped = star.attach_to_totals(yearly, "category", "cost", "price").groupBy(
        "store_id", "category", "year"
    )
    totals = grouped.agg(
        total(F.col("stock_days") * F.col("cost")).alias("value_days"),
        total_turnover(),
        total_costs(),
    )

    def annualized_ratio(amount: Column) -> Column:
        return F.when(
            F.col("value_days") > 0,
            DAYS_PER_YEAR * safe_divide(amount, F.col("value_days")),
        )

    margin = F.col("turnover") - F.col("costs")
    return totals.withColumns(
        {
            "turns": annualized_ratio(F.col("costs")),
            "margin_return": annualized_ratio(margin),
        }
    )
