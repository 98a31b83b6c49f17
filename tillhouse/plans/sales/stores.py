"""Time series reports of store turnover.

Sales are first aggregated per store and day or month, so a store's window partition holds at most
one row per calendar day, however skewed the sales are.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.money import TOTAL_TYPE, safe_divide, total_turnover
from tillhouse.operators.frames import scalar_aggregate
from tillhouse.operators.quantiles import with_median
from tillhouse.plans.star import StarSchema


def _daily_turnover(star: StarSchema) -> DataFrame:
    return star.dated_sales("price").groupBy("store_id", "day").agg(total_turnover())


def store_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return each store's monthly turnover with its prior-month, prior-year and year-to-date values.

    A comparison month without sales gives null. ``growth`` is year over year, and is null unless the
    prior-year turnover is positive.
    """
    sales = StarSchema(spark, location).dated_sales("price")
    monthly = sales.groupBy("store_id", month_start("day").alias("month_start")).agg(
        total_turnover()
    )
    store_window = Window.partitionBy("store_id").orderBy("month")

    def lag_turnover(months: int) -> Column:
        return F.first("turnover").over(store_window.rangeBetween(-months, -months))

    ytd_window = Window.partitionBy("store_id", F.year("month_start")).orderBy("month")
    comparison = monthly.withColumn("month", month_index("month_start")).select(
        *monthly.columns,
        lag_turnover(1).alias("previous_month"),
        lag_turnover(12).alias("previous_year"),
        F.sum("turnover").over(ytd_window).alias("year_to_date"),
    )
    previous_year = F.col("previous_year")
    growth = F.when(
        previous_year > 0, safe_divide(F.col("turnover") - previous_year, previous_year)
    )
    return comparison.select(
        *monthly.columns,
        "previous_month",
        "previous_year",
        growth.alias("growth"),
        "year_to_date",
    )


def rolling_store_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Return each store's zero-filled daily turnover, with 7- and 28-day rolling totals to smooth weekly seasonality."""
    store_window = Window.partitionBy("store_id").orderBy("day")
    selling_days = _daily_turnover(StarSchema(spark, location)).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(store_window), 1), "day")
    )
    # Fill date gaps by exploding each selling day into itself and the following days without sales.
    daily = selling_days.select(
        "store_id",
        "turnover",
        F.posexplode(F.sequence("day", "until")).alias("silent", "day"),
    )
    has_sales = F.col("silent") == 0
    daily = daily.withColumn(
        "turnover", F.when(has_sales, F.col("turnover")).otherwise(0).cast(TOTAL_TYPE)
    )
    window_7d = store_window.rowsBetween(-6, 0)
    window_28d = store_window.rowsBetween(-27, 0)
    return daily.select(
        "store_id",
        "day",
        "turnover",
        F.sum("turnover").over(window_7d).alias("turnover_7d"),
        F.sum("turnover").over(window_28d).alias("turnover_28d"),
        F.count_if(has_sales).over(window_28d).cast("int").alias("selling_days_28d"),
    )


def unusual_store_days(
    spark: SparkSession, location: str, *, min_peers: int = 5, spreads: int = 5
) -> DataFrame:
    """Detect outliers in daily store turnover, such as promotions and till faults, with a robust ``score``.

    ``usual`` is the median turnover of the store's selling days on the same weekday, and ``spread`` is the
    median absolute deviation. Using medians keeps the outliers from inflating the threshold.
    """
    group_columns = ["store_id", "weekday"]
    daily = _daily_turnover(StarSchema(spark, location)).withColumn(
        "weekday", F.dayofweek("day")
    )
    daily = with_median(daily, group_columns, "turnover", "usual")
    daily = daily.withColumn(
        "excess",
        F.col("turnover").cast(daily.schema["usual"].dataType) - F.col("usual"),
    )
    daily = with_median(
        daily.withColumn("deviation", F.abs("excess")),
        group_columns,
        "deviation",
        "spread",
    )
    outliers = daily.withColumn(
        "peers", F.count("*").over(Window.partitionBy(group_columns))
    ).filter(
        (F.col("peers") >= min_peers)
        & (F.col("spread") > 0)
        & (F.col("deviation") > spreads * F.col("spread"))
    )
    return outliers.select(
        "store_id",
        "day",
        "turnover",
        F.col("usual").cast("double"),
        F.col("spread").cast("double"),
        safe_divide(F.col("excess"), F.col("spread")).alias("score"),
    )


def store_sales_gaps(
    spark: SparkSession, location: str, *, min_days: int = 3
) -> DataFrame:
    """Find sales gaps of at least ``min_days`` after a store's first sale, which indicate a closure or missing data.

    An ongoing gap is flagged ``still_silent`` and ends on the latest sale date across all stores.
    """
    sales = StarSchema(spark, location).dated_sales()
    next_day = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    selling_days = (
        sales.select("store_id", "day").distinct().withColumn("next_day", next_day)
    )
    gap_end = F.coalesce(
        F.date_sub("next_day", 1), scalar_aggregate(sales, F.max("day"))
    )
    gaps = selling_days.select(
        "store_id",
        F.date_add("day", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        F.datediff(gap_end, "day").alias("days"),
        F.isnull("next_day").alias("still_silent"),
    )
    return gaps.filter(F.col("days") >= min_days)
