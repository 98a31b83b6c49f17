"""Populate the calendar dimension. A sale cannot be published until its date is in the calendar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_columns
from tillhouse.model.tables import DIM_CALENDAR, STG_SALES
from tillhouse.sources.warehouse import Warehouse, open_target

FIRST_DAY = date(2018, 1, 1)
LAST_DAY = date(2030, 12, 31)


def build_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one calendar row per day from ``start`` to ``end``, inclusive."""
    day = F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int"))
    return (
        spark.range((end - start).days + 1)
        .withColumns(calendar_columns(day))
        .drop("id")
    )


def add_missing_days(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Append and return the days whose ``date`` and ``date_key`` are both missing from the calendar."""
    calendar = warehouse.table(DIM_CALENDAR)
    existing = calendar.read()
    days = build_calendar(warehouse.spark, start, end)
    missing = days.join(existing, "date", "left_anti").join(
        existing, "date_key", "left_anti"
    )
    return calendar.append(missing.hint("rebalance"))


def extend_calendar(
    spark: SparkSession,
    location: str,
    *,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    target: str | None = None
) -> DataFrame:
    """Add the missing days in a range to the calendar and return them with their staged sales counts."""
    warehouse = open_target(spark, location, target)
    staged_counts = (
        warehouse.read(STG_SALES).groupBy(F.col("sale_date").alias("date")).count()
    )
    added = add_missing_days(warehouse, start, end).join(staged_counts, "date", "left")
    return added.select(
        *DIM_CALENDAR.columns, F.coalesce("count", F.lit(0)).alias("waiting_sales")
    )
