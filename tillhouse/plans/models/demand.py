"""Time series models of demand.

Every model is a closed-form weighted sum, so a regular aggregation fits all series at once without
collecting, sorting or gap-filling them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, week_start
from tillhouse.functions.money import safe_divide
from tillhouse.operators.frames import scalar_aggregate, scalar
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize

_WEEKS_PER_YEAR = 52
_LEVEL_WEEKS = 13
# Weekly decay factors. A store's sales volume changes faster than its category mix.
_STORE_DECAY = 0.85
_MIX_DECAY = 0.98


def smoothed_product_demand(
    spark: SparkSession, location: str, *, alpha: float = 0.2
) -> DataFrame:
    """Estimate each product's current chain-wide weekly demand, for purchase planning.

    ``level`` is an exponentially weighted mean from the product's first week to the chain's latest week.
    Weeks without sales, or with more returns than sales, count as 0.
    """
    sales = (
        StarSchema(spark, location).dated_sales().withColumn("week", week_start("day"))
    )
    weekly = sales.groupBy("product_id", "week").agg(
        F.greatest(F.sum("units_sold"), F.lit(0)).alias("demand")
    )
    weekly = weekly.withColumn(
        "age",
        (F.datediff(scalar_aggregate(sales, F.max("week")), "week") / 7).cast("int"),
    )
    decayed_demand = F.col("demand") * F.pow(F.lit(1 - alpha), "age")
    # The first week initializes the level at full weight; each later week is weighted by alpha.
    level = alpha * F.sum(decayed_demand) + (1 - alpha) * F.max_by(
        decayed_demand, "age"
    )
    return weekly.groupBy("product_id").agg(
        F.min("week").alias("first_week"),
        (F.max("age") + 1).alias("weeks"),
        level.alias("level"),
    )


def product_sales_trends(
    spark: SparkSession, location: str, *, min_months: int = 3
) -> DataFrame:
    """Estimate each product's sales trend with a linear regression of monthly units on time.

    ``slope`` is in units per month. The sums are exact integers, so a flat series has a slope of
    exactly 0.
    """

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(38,0)")

    sales = (
        StarSchema(spark, location)
        .dated_sales()
        .withColumn("month", month_index("day"))
    )
    monthly = sales.groupBy("product_id", "month").agg(
        to_decimal(F.sum("units_sold")).alias("y")
    )
    sums = monthly.groupBy("product_id").agg(
        F.min("month").alias("first_month"),
        F.sum("y").alias("sum_y"),
        F.sum(F.col("y") * F.col("y")).alias("sum_yy"),
        (F.sum(F.col("y") * F.col("month")) - F.sum("y") * F.min("month")).alias(
            "sum_xy"
        ),
    )
    series = sums.withColumn(
        "months", scalar_aggregate(sales, F.max("month")) - F.col("first_month") + 1
    )

    # With x = 0 .. n-1, the sums over x have a closed form, so only those involving y come from the data.
    n = to_decimal(F.col("months"))
    sum_y = F.col("sum_y")
    sum_xy = F.col("sum_xy")
    scaled_cov = 2 * sum_xy - (n - 1) * sum_y
    scaled_var_y = n * F.col("sum_yy") - sum_y * sum_y
    return series.filter(F.col("months") >= min_months).select(
        "product_id",
        "months",
        safe_divide(6 * scaled_cov, n * (n * n - 1)).alias("slope"),
        safe_divide((4 * n - 2) * sum_y - 6 * sum_xy, n * (n + 1)).alias("intercept"),
        safe_divide(
            3 * F.pow(scaled_cov, 2), (n * n - 1).cast("double") * scaled_var_y
        ).alias("r_squared"),
    )


def _forecast_chain_units(units_by_week: dict[int, int], horizon: int) -> list[float]:
    """Forecast chain-wide units from week 0 as the recent level adjusted by half of last year's seasonal effect."""
    first_week = min(units_by_week, default=-1)

    def trailing_mean(end_week: int) -> float:
        weeks = range(max(end_week - _LEVEL_WEEKS, first_week), end_week)
        return max(sum(units_by_week.get(week, 0) for week in weeks), 0) / max(
            len(weeks), 1
        )

    current_level = trailing_mean(0)
    last_year_level = trailing_mean(-_WEEKS_PER_YEAR)
    if last_year_level == 0:
        return [current_level] * horizon
    seasonal_factors = (
        max(units_by_week.get(week - _WEEKS_PER_YEAR, last_year_level), 0)
        / last_year_level
        for week in range(horizon)
    )
    return [current_level * (1 + factor) / 2 for factor in seasonal_factors]


def _decay_weighted_units(decay: float) -> Column:
    """Sum units before week 0, weighted exponentially by ``decay`` per week. Return null if there are none."""
    weight = F.when(F.col("week") < 0, F.pow(F.lit(decay), -F.col("week")))
    return F.sum(weight * F.greatest("units", F.lit(0)))


def _series_shares(weekly: DataFrame, horizon: int) -> DataFrame:
    """Return the expected ``share`` of chain-wide units and the ``actuals`` for each series starting before week 0."""
    stores = weekly.groupBy("store_id").agg(
        _decay_weighted_units(_STORE_DECAY).alias("recent"),
        _decay_weighted_units(_MIX_DECAY).alias("usual"),
    )
    actuals = [
        F.sum(F.when(F.col("week") == week, F.col("units")).otherwise(0))
        for week in range(horizon)
    ]
    series = weekly.groupBy("store_id", "category").agg(
        _decay_weighted_units(_MIX_DECAY).alias("own"),
        F.array(actuals).alias("actuals"),
    )
    share = safe_divide(
        F.col("recent"), scalar_aggregate(stores, F.sum("recent"))
    ) * safe_divide(F.col("own"), F.col("usual"))
    series_with_history = series.filter(F.isnotnull("own")).join(stores, "store_id")
    return series_with_history.withColumn("share", F.coalesce(share, F.lit(0.0)))


def forecast_store_demand(
    spark: SparkSession, location: str, *, horizon: int = 8
) -> DataFrame:
    """Backtest the latest ``horizon`` weeks per store and category, returning forecasts alongside actuals.

    Individual series are too sparse to estimate seasonality, so the forecast is top-down: chain-wide units
    times the store's recent share of the chain, times the category's long-run share of the store.
    """
    sales = (
        StarSchema(spark, location)
        .dated_sales("category")
        .withColumn("monday", F.unix_date(week_start("day")))
    )
    weekly = materialize(
        sales.groupBy("store_id", "category", "monday").agg(
            F.sum("units_sold").alias("units")
        )
    )
    forecast_start = (scalar(weekly, F.max("monday")) or 0) - 7 * (horizon - 1)
    weekly = weekly.withColumn(
        "week", ((F.col("monday") - forecast_start) / 7).cast("int")
    )

    history = weekly.filter(F.col("week").between(-_WEEKS_PER_YEAR - _LEVEL_WEEKS, -1))
    chain_forecast = _forecast_chain_units(
        dict(history.groupBy("week").agg(F.sum("units")).collect()), horizon
    )
    forecast_weeks = _series_shares(weekly, horizon).select(
        "*", F.posexplode("actuals").alias("week", "actual_units")
    )
    return forecast_weeks.select(
        "store_id",
        "category",
        F.date_from_unix_date(forecast_start + 7 * F.col("week")).alias("week_start"),
        "actual_units",
        F.round(F.col("share") * F.lit(chain_forecast)[F.col("week")], 6).alias(
            "forecast_units"
        ),
    )
