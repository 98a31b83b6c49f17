"""Inventory analytics that compare stock with sales.

Both sides are reduced to one row per store and product (or store, product and day) before being combined.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.operators.allocation import allocate
from tillhouse.operators.frames import scalar_aggregate
from tillhouse.operators.merge import last_per_key
from tillhouse.plans.star import STORE_PRODUCT_KEY, StarSchema

COVER_WINDOW_DAYS = 28


def stock_cover(spark: SparkSession, location: str) -> DataFrame:
    """Compute days of cover per store and product from the latest stock count and the last 28 days of sales.

    The status is the first that applies of ``uncounted``, ``out``, ``idle`` (no net sales), ``low``
    (less than 28 days of cover) and ``ok``.
    """
    star = StarSchema(spark, location)
    recent_sales = star.sales_since(
        F.date_sub(star.last_sale_day(), COVER_WINDOW_DAYS - 1)
    )
    demand = recent_sales.groupBy(STORE_PRODUCT_KEY).agg(
        F.sum("units_sold").alias("units_28d")
    )
    in_stock = F.col("in_stock")
    units = F.col("units_28d")
    status = (
        F.when(in_stock.isNull(), "uncounted")
        .when(in_stock <= 0, "out")
        .when(units <= 0, "idle")
        .when(in_stock < units, "low")
        .otherwise("ok")
    )
    cover_days = F.when(
        (in_stock > 0) & (units > 0),
        COVER_WINDOW_DAYS * in_stock.cast("bigint") / units,
    )
    joined = (
        star.latest_counts()
        .join(demand, STORE_PRODUCT_KEY, "full")
        .fillna(0, subset=["units_28d"])
    )
    return joined.withColumns({"status": status, "cover_days": cover_days})


def stock_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Recommend stock transfers from overstocked to understocked stores.

    A store has a shortage below its last 28 days of sales, and a surplus above twice that level.
    The largest surplus is allocated to the largest shortage first. Unknown stores and products are excluded.
    """
    counted = stock_cover(spark, location).filter(F.isnotnull("in_stock"))
    counted = StarSchema(spark, location).attach_to_totals(counted, *STORE_PRODUCT_KEY)
    on_hand = F.greatest("in_stock", F.lit(0))
    demand = F.greatest("units_28d", F.lit(0))
    balance = F.when(on_hand < demand, on_hand - demand).otherwise(
        F.greatest(on_hand - 2 * demand, F.lit(0))
    )
    transfers = allocate(
        counted.withColumn("balance", balance), "product_id", "store_id"
    )
    return transfers.withColumnsRenamed(
        {"giver": "from_store_id", "taker": "to_store_id"}
    )


def dead_stock(spark: SparkSession, location: str, *, idle_days: int = 90) -> DataFrame:
    """Return stock with no sales in its store for ``idle_days`` as of the chain's last sale, valued at cost."""
    star = StarSchema(spark, location)
    sales = star.dated_sales().filter(F.col("units_sold") > 0)
    last_sales = sales.groupBy(STORE_PRODUCT_KEY).agg(
        F.max("day").alias("last_sale_day")
    )
    stocked = (
        star.latest_counts()
        .filter(F.col("in_stock") > 0)
        .join(last_sales, STORE_PRODUCT_KEY, "left")
    )
    idle = stocked.withColumn(
        "idle_days", F.datediff(scalar_aggregate(sales, F.max("day")), "last_sale_day")
    )
    unsold = idle.filter(F.isnull("idle_days") | (F.col("idle_days") >= idle_days))
    cost_value = (
        (F.col("in_stock") * F.col("cost")).cast(TOTAL_TYPE).alias("cost_value")
    )
    return star.attach_to_totals(unsold, "cost", how="left").select(
        *unsold.columns, cost_value
    )


def stock_movements(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile consecutive stock counts per store and product with the sales between them.

    A count is treated as start-of-day stock. A positive ``net_inflow`` is a delivery, and a negative
    one is shrinkage. Counts and sales are unioned into one timeline to avoid a range join.
    """
    star = StarSchema(spark, location)
    daily_key = [*STORE_PRODUCT_KEY, "day"]
    counts = star.counts.select(
        *STORE_PRODUCT_KEY, to_utc_date("row_created").alias("day"), "id", "in_stock"
    )
    counts = last_per_key(counts, daily_key, ["id"]).withColumn("units", F.lit(0))
    sales = (
        star.dated_sales().groupBy(daily_key).agg(F.sum("units_sold").alias("units"))
    )
    events = counts.unionByName(sales, allowMissingColumns=True)

    window = Window.partitionBy(STORE_PRODUCT_KEY).orderBy(
        "day", F.asc_nulls_last("id")
    )
    sold_before = F.sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    count_events = events.withColumn("sold_before", sold_before).filter(
        F.isnotnull("id")
    )
    periods = count_events.select(
        *STORE_PRODUCT_KEY,
        F.col("day").alias("to_day"),
        F.lag("day").over(window).alias("from_day"),
        F.lag("in_stock").over(window).alias("opening_stock"),
        F.col("in_stock").alias("closing_stock"),
        (F.col("sold_before") - F.lag("sold_before").over(window)).alias("sold_units"),
    )
    net_inflow = F.col("sold_units") + F.col("closing_stock") - F.col("opening_stock")
    return periods.filter(F.isnotnull("from_day")).withColumn("net_inflow", net_inflow)
