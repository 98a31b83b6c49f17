"""Append-only ledger of closed periods, which late-arriving sales and price changes cannot restate."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import validate_grain, period_start, to_utc_date
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.model.tables import TableSpec, derived_table
from tillhouse.plans.star import STORE_PRODUCT_KEY, StarSchema
from tillhouse.sources.warehouse import open_target

GRACE_DAYS = 7


def sales_ledger_table(grain: str) -> TableSpec:
    """Return the table spec for the ledger of closed periods at the given grain."""
    key = {"period_start": "date", "store_id": "bigint", "product_id": "bigint"}
    measures = {
        "units": "bigint",
        "turnover": TOTAL_TYPE,
        "costs": TOTAL_TYPE,
        "late_units": "bigint",
        "late_turnover": TOTAL_TYPE,
    }
    return derived_table(f"sales_ledger_{validate_grain(grain)}", key | measures)


def _first_open_period(timestamp: Column, grain: str) -> Column:
    return period_start(F.date_sub(to_utc_date(timestamp), GRACE_DAYS), grain)


def close_sales_periods(
    spark: SparkSession,
    location: str,
    *,
    grain: str = "month",
    target: str | None = None,
) -> DataFrame:
    """Append newly closed years, months, weeks or days to the ledger for ``grain`` and return the full ledger.

    A period closes after a seven-day grace period, measured against the latest sale's ``row_created``. Sales
    published after that are late and are posted to the earliest period open at the time. The same applies to
    backdated sales that arrive after their period was written. Amounts use the prices in effect at closing.
    """
    warehouse = open_target(spark, location, target)
    ledger = warehouse.table(sales_ledger_table(grain))
    star = StarSchema(spark, warehouse.location)
    prev_open_from = (
        date.fromisoformat(ledger.note("open_from")) if ledger.version() else None
    )
    open_from, last_id = star.sales.agg(
        _first_open_period(F.max("row_created"), grain), F.max("id")
    ).first()
    if open_from is None or (prev_open_from and open_from <= prev_open_from):
        return ledger.read()

    sale_period = period_start(F.col("day"), grain)
    watermark = F.lit(prev_open_from).cast("date")
    min_period_if_new = F.when(
        F.col("id") > F.lit(ledger.note("last_sale_id")), watermark
    )
    posting_period = F.greatest(
        sale_period, _first_open_period(F.col("row_created"), grain), min_period_if_new
    )
    sales = star.dated_sales().filter(
        (posting_period < open_from)
        & F.coalesce(posting_period >= watermark, F.lit(True))
    )
    late_units = F.when(posting_period > sale_period, F.col("units_sold")).otherwise(0)
    totals = sales.groupBy(
        posting_period.alias("period_start"), *STORE_PRODUCT_KEY
    ).agg(F.sum("units_sold").alias("units"), F.sum(late_units).alias("late_units"))
    amounts = {
        "turnover": F.col("units") * F.col("price"),
        "costs": F.col("units") * F.col("cost"),
        "late_turnover": F.col("late_units") * F.col("price"),
    }
    entries = star.attach_to_totals(totals, "store_id", "cost", "price").withColumns(
        amounts
    )
    ledger.append(entries, open_from=open_from.isoformat(), last_sale_id=last_id)
    return ledger.read()
