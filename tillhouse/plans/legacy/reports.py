"""The four standard reports computed with legacy conventions, plus a turnover reconciliation report."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, total, round_to_whole_units
from tillhouse.functions.parsing import parse_integer
from tillhouse.operators.frames import union_all
from tillhouse.plans.baskets.totals import average_basket, receipt_totals
from tillhouse.plans.sales.periods import daily_turnover_report, daily_units_report
from tillhouse.plans.star import StarSchema
from tillhouse.plans.stock.levels import stock_level_report


class LegacyStarSchema(StarSchema):
    """A star schema that joins each fact to every product whose business key parses to the fact's product id."""

    @cached_property
    def products(self) -> DataFrame:
        rounded_amounts = {
            column: round_to_whole_units(F.col(column)) for column in ("cost", "price")
        }
        return super().products.withColumns(
            {"product_id": parse_integer(F.col("row_key")), **rounded_amounts}
        )


def units_sold_literal(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``units_sold`` report using legacy conventions."""
    return daily_units_report(LegacyStarSchema(spark, location))


def turnover_and_costs_literal(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``turnover_and_costs`` report using legacy conventions."""
    return daily_turnover_report(LegacyStarSchema(spark, location))


def basket_averages_literal(
    spark: SparkSession, location: str, *, fail_on_empty_basket: bool = False
) -> DataFrame:
    """Return the ``basket_averages`` report using legacy conventions.

    The legacy report fails if a basket's quantities sum to zero. Set ``fail_on_empty_basket`` to reproduce this.
    """
    baskets = receipt_totals(LegacyStarSchema(spark, location))
    if fail_on_empty_basket:
        error_message = F.concat(
            F.lit("no price per item: the items cancel out on receipt "), "receipt"
        )
        baskets = baskets.filter(
            F.assert_true(F.col("total_items") != 0, error_message).isNull()
        )
    return average_basket(baskets)


def stock_levels_literal(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``stock_levels`` report using legacy conventions."""
    return stock_level_report(LegacyStarSchema(spark, location))


def turnover_literal_gap(spark: SparkSession, location: str) -> DataFrame:
    """Compare standard and legacy turnover for the same sales, per product name and year."""
    star = StarSchema(spark, location)
    legacy = LegacyStarSchema(spark, location)
    units = (
        star.sales_with("store_id", "year")
        .groupBy("product_id", "year")
        .agg(F.sum("units_sold").alias("units"))
    )
    prices = union_all(
        [
            star.products.selectExpr(
                "product_id", "product_name", "price", "0 AS literal_price"
            ),
            legacy.products.selectExpr(
                "product_id", "product_name", "0 AS price", "price AS literal_price"
            ),
        ]
    )
    turnover = total(F.col("units") * F.col("price"))
    legacy_turnover = total(F.col("units") * F.col("literal_price"))
    gap = (legacy_turnover - turnover).cast(TOTAL_TYPE)
    by_product_year = units.join(prices, "product_id").groupBy("product_name", "year")
    return by_product_year.agg(
        turnover.alias("turnover"),
        legacy_turnover.alias("literal_turnover"),
        gap.alias("gap"),
    )
