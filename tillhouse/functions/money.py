"""Exact money arithmetic. Amounts stay decimal; only ratios become floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"
MEAN_TYPE = "decimal(38,6)"
WHOLE_UNITS_TYPE = "decimal(18,0)"


def total(amount: Column | str) -> Column:
    """Sum an amount column, exact to the cent."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_turnover() -> Column:
    """Sum ``units_sold * price`` as ``turnover``."""
    return total(F.col("units_sold") * F.col("price")).alias("turnover")


def total_costs() -> Column:
    """Sum ``units_sold * cost`` as ``costs``."""
    return total(F.col("units_sold") * F.col("cost")).alias("costs")


def sales_measures() -> list[Column]:
    """Return the aggregates used by most sales reports: ``units``, ``turnover`` and ``costs``."""
    return [F.sum("units_sold").alias("units"), total_turnover(), total_costs()]


def decimal_divide(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded half away from zero to six decimal places, or null if ``count`` is 0.

    With these operand types Spark's division already has scale 6, so the result is rounded only once.
    Narrower types would give a larger scale, and the final cast would then cause double rounding.
    """
    return F.try_divide(amount.cast(MEAN_TYPE), count.cast("decimal(20,0)")).cast(
        MEAN_TYPE
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_to_whole_units(amount: Column) -> Column:
    """Round an amount half away from zero to whole currency units."""
    return amount.cast(WHOLE_UNITS_TYPE)
