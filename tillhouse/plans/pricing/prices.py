"""Product price history, point-in-time pricing and the impact of price changes on reported turnover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import join_matching_names
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.functions.parsing import parse_integer
from tillhouse.model.entities import PRODUCT
from tillhouse.model.tables import DIM_PRODUCT, MONEY, STG_SALES, derived_table
from tillhouse.operators.history import as_of_join, build_validity_periods
from tillhouse.operators.merge import last_per_key
from tillhouse.operators.rules import repair
from tillhouse.operators.skew import skew_join
from tillhouse.plans.loading.dimensions import get_latest_rows
from tillhouse.plans.star import StarSchema
from tillhouse.sources.warehouse import Warehouse, open_target

PRICE_HISTORY = derived_table(
    "product_price_history",
    {
        "row_key": "string",
        "version": "int",
        "cost": MONEY,
        "price": MONEY,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
    },
)


def _read_repaired_products(warehouse: Warehouse) -> DataFrame:
    return repair(warehouse.read(PRODUCT.staging), PRODUCT.rules)


def _read_price_observations(warehouse: Warehouse) -> DataFrame:
    """Union staged and published costs and prices, timestamped by ``seen``. Published rows have a null batch id."""
    columns = ["id", "row_key", "cost", "price"]
    staged = _read_repaired_products(warehouse).selectExpr(
        *columns, "true AS staged", "row_created AS seen", "row_batch_id"
    )
    published = warehouse.read(DIM_PRODUCT).selectExpr(
        *columns, "false AS staged", "row_modified AS seen"
    )
    return staged.unionByName(published, allowMissingColumns=True).filter(
        F.isnotnull("row_key")
    )


def product_price_history(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's cost and price.

    A published row is valid from its last modification and a staged row from its creation. On equal
    timestamps, staged rows take precedence, then the highest id. Previously stored versions are retained.
    Run this before each load, because loading removes the old values from both source tables.
    """
    warehouse = open_target(spark, location, target)
    history = warehouse.table(PRICE_HISTORY)
    existing = history.read().select(
        "row_key", "cost", "price", F.col("valid_from").alias("seen")
    )
    observations = _read_price_observations(warehouse).unionByName(
        existing, allowMissingColumns=True
    )
    deduplicated = last_per_key(observations, ["row_key", "seen"], ["staged", "id"])
    versions = build_validity_periods(
        deduplicated, "row_key", "seen", ["cost", "price"]
    )
    history.overwrite(versions.withColumn("is_current", F.isnull("valid_to")))
    return history.read()


def price_sales_as_of_batch(spark: SparkSession, location: str) -> DataFrame:
    """Compute each staged sale's turnover at the price in effect as of its batch.

    ``price_source`` is ``staged`` for the latest staged price up to the sale's batch, ``published`` when
    falling back to the published price, and ``none`` if neither exists.
    """
    warehouse = Warehouse(spark, location)
    prices = _read_price_observations(warehouse).withColumn(
        "product_key", parse_integer(F.col("row_key"))
    )
    versions = last_per_key(
        prices.drop("row_key", "cost", "seen"), ["product_key", "row_batch_id"], ["id"]
    ).drop("id")
    price_source = (
        F.when(F.isnull("staged"), "none")
        .when(F.col("staged"), "staged")
        .otherwise("published")
    )
    return as_of_join(
        warehouse.read(STG_SALES), versions, "product_key", "row_batch_id"
    ).select(
        F.col("id").alias("staged_id"),
        "product_key",
        "row_batch_id",
        price_source.alias("price_source"),
        "price",
        (F.col("units_sold") * F.col("price")).cast(TOTAL_TYPE).alias("turnover"),
    )


def suspicious_prices(
    spark: SparkSession, location: str, *, factor: int = 10
) -> DataFrame:
    """Flag staged prices that pass validation but look like entry errors, with the turnover each would restate.

    The reasons are a ``jump`` or ``drop`` by at least ``factor`` from the published price, a ``markup`` to
    at least ``factor`` times the cost, and a price ``below_cost``.
    """
    star = StarSchema(spark, location)
    staged = star.warehouse.read(PRODUCT.staging).filter(
        F.isnotnull("row_key") & (F.col("price") > 0)
    )
    published = star.products.select(
        "row_key", "product_id", F.col("price").alias("published_price")
    )
    price = F.col("price")
    published_price = F.col("published_price")
    cost = F.col("cost")
    checks = {
        "jump": (published_price > 0) & (price >= factor * published_price),
        "drop": factor * price <= published_price,
        "markup": (cost > 0) & (price >= factor * cost),
        "below_cost": price < cost,
    }
    flagged = skew_join(staged, published, "row_key", "left").withColumn(
        "reasons", join_matching_names(checks)
    )
    product_units = star.sales.groupBy("product_id").agg(
        F.sum("units_sold").alias("units")
    )
    restated_turnover = F.coalesce(
        F.col("units") * (price - published_price), F.lit(0)
    ).cast(TOTAL_TYPE)
    return skew_join(
        flagged.filter(F.col("reasons") != ""), product_units, "product_id", "left"
    ).select(
        F.col("id").alias("staged_id"),
        "row_key",
        "row_batch_id",
        "cost",
        "price",
        "published_price",
        "reasons",
        restated_turnover.alias("restated_turnover"),
    )


def price_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Compute how the staged prices would restate reported turnover, per category and month.

    Sales facts don't store a price, so publishing a new price also changes historical turnover.
    """
    star = StarSchema(spark, location)
    staged = _read_repaired_products(star.warehouse).select(
        "row_key", "row_batch_id", "id", "price"
    )
    new_prices = get_latest_rows(staged).select(
        "row_key", F.col("price").alias("new_price")
    )
    products = skew_join(star.products, new_prices, "row_key", "left").select(
        "product_id",
        "category",
        "price",
        F.coalesce("new_price", "price").alias("new_price"),
    )
    sales = star.sales_with("year_month").groupBy("product_id", "year_month")
    sales = sales.agg(
        F.sum("units_sold").alias("units"), F.count("*").alias("lines")
    ).join(products, "product_id")
    old_turnover = total(F.col("units") * F.col("price"))
    new_turnover = total(F.col("units") * F.col("new_price"))
    repriced_lines = F.when(
        F.col("new_price") != F.col("price"), F.col("lines")
    ).otherwise(0)
    return sales.groupBy("category", "year_month").agg(
        old_turnover.alias("turnover_before"),
        new_turnover.alias("turnover_after"),
        (new_turnover - old_turnover).cast(TOTAL_TYPE).alias("difference"),
        F.sum(repriced_lines).alias("repriced_lines"),
    )
