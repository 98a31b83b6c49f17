"""Units, turnover and costs by calendar period.

These reports exclude sales with no matching store, product or calendar row. They group by store
and product name, so stores or products that share a name are aggregated together.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import validate_grain
from tillhouse.functions.money import (
    TOTAL_TYPE,
    total_costs,
    decimal_divide,
    safe_divide,
    sales_measures,
    total,
    total_turnover,
)
from tillhouse.operators.codes import DictionaryEncoding
from tillhouse.operators.sizes import summary_tasks
from tillhouse.operators.skew import SALT_COLUMN, HotKeyDetector, aggregate_by_key
from tillhouse.plans.star import PRICED_PRODUCT_COLUMNS, STORE_PRODUCT_KEY, StarSchema

_NAME_COLUMNS = ["store_name", "product_name"]
_PERIOD_COLUMN_BY_GRAIN = {
    "year": "year",
    "month": "year_month",
    "week": "year_week",
    "day": "day",
}


def _daily_sales(
    star: StarSchema, tasks: int | None, *encodings: DictionaryEncoding
) -> DataFrame:
    """Sum ``units_sold`` by store id, product id and date key. The product join reuses the same shuffle of narrow rows."""
    keys = [*STORE_PRODUCT_KEY, "date_key"]
    total_units = F.sum("units_sold").alias("units_sold")
    detector = HotKeyDetector(star.sales, keys, "product_id", tasks=tasks, fine=True)

    def aggregate_and_join_prices(sales: DataFrame) -> DataFrame:
        return star.attach_in_tasks(
            sales.groupBy(*keys, SALT_COLUMN).agg(total_units),
            tasks,
            *PRICED_PRODUCT_COLUMNS,
            salted_by=detector
        )

    daily_sales = aggregate_by_key(
        star.sales, keys, aggregate_and_join_prices, tasks, detector, along="product_id"
    )
    return star.attach_in_tasks(daily_sales, tasks, *encodings)


def _daily_report(star: StarSchema, month: str, *measures: Column) -> DataFrame:
    """Aggregate and sort daily measures by store and product name. Both steps share one range partitioning."""
    date_columns = ["year", month, "week", "day"]
    tasks = summary_tasks(star.sales)
    store_encoding = star.codes("store_name")
    date_encoding = star.codes(*date_columns)
    group_columns = [*store_encoding.columns, "product_name", *date_encoding.columns]
    # Adjacent rows share a product, so the product columns compress best when placed together at the end.
    daily_sales = _daily_sales(star, tasks, store_encoding, date_encoding)
    daily_sales = daily_sales.select(
        *store_encoding.columns,
        *date_encoding.columns,
        "units_sold",
        *PRICED_PRODUCT_COLUMNS
    )
    partitioned = (
        daily_sales.repartitionByRange(tasks, *group_columns)
        if tasks
        else daily_sales.repartitionByRange(*group_columns)
    )
    totals = partitioned.groupBy(group_columns).agg(*measures)
    report = store_encoding.decode(date_encoding.decode(totals)).orderBy(group_columns)
    return report.select(
        *_NAME_COLUMNS, *date_columns, *totals.drop(*group_columns).columns
    )


def daily_units_report(star: StarSchema) -> DataFrame:
    """Build the sorted daily units report for the given star schema."""
    report = _daily_report(
        star, "month_name", F.sum("units_sold").alias("total_units_sold")
    )
    return report.withColumnRenamed("month_name", "month")


def daily_turnover_report(star: StarSchema) -> DataFrame:
    """Build the sorted daily turnover and costs report for the given star schema."""
    return _daily_report(star, "month_no", total_turnover(), total_costs())


def units_sold(spark: SparkSession, location: str) -> DataFrame:
    """Return the units sold per store, product and day.

    Rows are sorted by their columns from left to right. ``month`` is a name and sorts alphabetically.
    """
    return daily_units_report(StarSchema(spark, location))


def turnover_and_costs(spark: SparkSession, location: str) -> DataFrame:
    """Return turnover and costs per store, product and day, sorted by the columns from left to right."""
    return daily_turnover_report(StarSchema(spark, location))


def _explode_periods(
    grains: Collection[str] = tuple(_PERIOD_COLUMN_BY_GRAIN),
) -> Column:
    """Explode each row into one ``(grain, period)`` row per grain. Weeks don't roll up into months."""
    stack_args = (
        value
        for grain in grains
        for value in (
            F.lit(grain),
            F.col(_PERIOD_COLUMN_BY_GRAIN[grain]).cast("string"),
        )
    )
    return F.stack(F.lit(len(grains)), *stack_args).alias("grain", "period")


def sales_by_period(
    spark: SparkSession, location: str, *, grain: str | None = None
) -> DataFrame:
    """Aggregate sales per store and product at all four calendar grains, for drill-down reports.

    Set ``grain`` to year, month, week or day to return only that grain.
    """
    grains = (
        tuple(_PERIOD_COLUMN_BY_GRAIN) if grain is None else (validate_grain(grain),)
    )
    star = StarSchema(spark, location)
    store_encoding = star.codes("store_name")
    tasks = summary_tasks(star.sales, len(grains))
    group_columns = [*store_encoding.columns, "product_name"]

    def aggregate_by_period(sales: DataFrame) -> DataFrame:
        dated_sales = star.attach(sales, *map(_PERIOD_COLUMN_BY_GRAIN.get, grains))
        exploded = dated_sales.select(
            *group_columns,
            SALT_COLUMN,
            "units_sold",
            "cost",
            "price",
            _explode_periods(grains)
        )
        return exploded.groupBy("grain", "period", *group_columns, SALT_COLUMN).agg(
            *sales_measures()
        )

    # Explode by grain after the shuffle, so each sale is shuffled only once. Co-locating a product's
    # sales lets its repeated name, cost and price compress well.
    priced_sales = star.attach_priced(star.sales, store_encoding)
    detector = star.hot_groups(
        [store_encoding, "product_name"], along="product_name", tasks=tasks
    )
    totals = aggregate_by_key(
        priced_sales,
        group_columns,
        aggregate_by_period,
        tasks,
        detector,
        along="product_name",
    )
    return store_encoding.decode(totals).select(
        "grain", "period", *_NAME_COLUMNS, "units", "turnover", "costs"
    )


def avg_period_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Return the average chain-wide turnover per year, month, week and day, counting only periods with sales."""
    sales = StarSchema(spark, location).matched_sales(
        *_PERIOD_COLUMN_BY_GRAIN.values(), "price"
    )
    daily_totals = (
        sales.groupBy(*_PERIOD_COLUMN_BY_GRAIN.values())
        .agg(total_turnover())
        .select("turnover", _explode_periods())
    )
    period_totals = daily_totals.groupBy("grain", "period").agg(
        total("turnover").alias("turnover")
    )
    grain_totals = period_totals.groupBy("grain").agg(
        F.count("*").alias("periods"), total("turnover").alias("total_turnover")
    )
    return grain_totals.withColumn(
        "avg_turnover", decimal_divide(F.col("total_turnover"), F.col("periods"))
    )


def margin_cube(spark: SparkSession, location: str) -> DataFrame:
    """Compute the margin (turnover minus costs) for every combination of city, category and year.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for city, 2 for category and 1 for year.
    It distinguishes subtotal rows from null dimension values.
    """
    dimensions = ["city", "category", "year"]
    # The cube expands each input row into eight, so pre-aggregate the sales to its finest grain.
    base_totals = (
        StarSchema(spark, location)
        .matched_sales(*dimensions, "cost", "price")
        .groupBy(dimensions)
        .agg(*sales_measures())
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("units").alias("units"),
        total("turnover").alias("turnover"),
        total("costs").alias("costs"),
    )
    margin = (F.col("turnover") - F.col("costs")).cast(TOTAL_TYPE)
    rate = safe_divide(margin, F.col("turnover"))
    return cube.select(
        "level",
        *dimensions,
        "units",
        "turnover",
        "costs",
        margin.alias("margin"),
        rate.alias("margin_rate")
    )
