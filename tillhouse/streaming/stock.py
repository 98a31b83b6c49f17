"""Streaming metrics computed from stock counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import SECONDS_PER_HOUR, time_bucket
from tillhouse.model.tables import STG_INVENTORY, STG_SALES, derived_table
from tillhouse.operators.bloom import bloom_prefilter
from tillhouse.operators.merge import last_per_key
from tillhouse.operators.skew import skew_join
from tillhouse.sources.warehouse import Warehouse, open_target
from tillhouse.streaming.replay import DEFAULT_MICRO_BATCHES, split_by_hash, replay
from tillhouse.streaming.sinks import for_each_micro_batch, build_progress_metadata

STOCKOUT_HOURS = 168

_WEEK_SECONDS = STOCKOUT_HOURS * SECONDS_PER_HOUR
_STORE_PRODUCT_KEY = ["store_key", "product_key"]

STOCK_POSITIONS = derived_table(
    "live_stock_positions",
    {
        "store_key": "bigint",
        "product_key": "bigint",
        "latest": "struct<row_created:timestamp,id:bigint,in_stock:int>",
        "previous": "struct<row_created:timestamp,id:bigint,in_stock:int>",
        "counts": "bigint",
    },
)
STOCKOUT_EVENTS = derived_table(
    "live_stockout_events",
    {
        "store_key": "bigint",
        "product_key": "bigint",
        "id": "bigint",
        "at": "timestamp",
        "is_sale": "boolean",
        "units": "int",
        "week": "bigint",
    },
    partition_by=("week",),
)
SALES_AFTER_STOCKOUT = derived_table(
    "live_sales_after_stockout",
    {
        "count_id": "bigint",
        "sale_id": "bigint",
        "store_key": "bigint",
        "product_key": "bigint",
        "counted_at": "timestamp",
        "sold_at": "timestamp",
        "in_stock": "int",
        "units_sold": "smallint",
    },
)


def merge_positions(positions_df: DataFrame) -> DataFrame:
    """Merge positions into one row per store and product, keeping the two latest stock counts."""
    stock_counts_df = positions_df.select(
        *_STORE_PRODUCT_KEY, F.explode(F.array("latest", "previous")).alias("count")
    ).dropna()
    # A rank-only window lets Spark push down the limit, so each task shuffles at most two counts per key.
    recency_rank = F.row_number().over(
        Window.partitionBy(_STORE_PRODUCT_KEY).orderBy(F.desc("count"))
    )
    latest_two_by_key = (
        stock_counts_df.withColumn("age", recency_rank)
        .filter(F.col("age") <= 2)
        .groupBy(_STORE_PRODUCT_KEY)
    )
    previous_count = F.when(F.count("*") == 2, F.min("count"))
    latest_counts_df = latest_two_by_key.agg(
        F.max("count").alias("latest"), previous_count.alias("previous")
    )
    return latest_counts_df.join(
        positions_df.groupBy(_STORE_PRODUCT_KEY).agg(F.sum("counts").alias("counts")),
        _STORE_PRODUCT_KEY,
    )


def current_positions(positions_df: DataFrame) -> DataFrame:
    """Return the current position per store and product: the row with the highest ``counts`` value."""
    return last_per_key(positions_df, _STORE_PRODUCT_KEY, ["counts"])


def stock_position_writer(
    warehouse: Warehouse, counts: DataFrame, compact_every: int = 20
) -> DataStreamWriter:
    """Append updated positions for only the store and product keys present in each micro-batch.

    Compaction removes superseded positions after every ``compact_every`` micro-batches.
    """
    positions_table = warehouse.table(STOCK_POSITIONS)

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        if progress := build_progress_metadata(positions_table, batch_id):
            affected_df = current_positions(
                bloom_prefilter(positions_table.read(), batch_df, _STORE_PRODUCT_KEY)
            )
            affected_df = affected_df.join(
                batch_df.select(_STORE_PRODUCT_KEY).distinct(),
                _STORE_PRODUCT_KEY,
                "left_semi",
            )
            positions_table.append(
                merge_positions(
                    affected_df.unionByName(batch_df, allowMissingColumns=True)
                ),
                **progress,
            )
        if (batch_id + 1) % compact_every == 0:
            positions_table.overwrite(current_positions(positions_table.read()))

    valid_df = counts.dropna(subset=[*_STORE_PRODUCT_KEY, "in_stock"])
    partial_positions_df = valid_df.select(
        *_STORE_PRODUCT_KEY,
        F.struct("row_created", "id", "in_stock").alias("latest"),
        F.lit(1).alias("counts"),
    )
    return for_each_micro_batch(partial_positions_df, merge_counts)


def _sales_after_stockout(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Join stockout events in ``counts`` to later sale events in ``sales``. The join key includes week to limit fan-out."""
    stockouts_df = counts.filter("NOT is_sale").selectExpr(
        *_STORE_PRODUCT_KEY,
        "id AS count_id",
        "at AS counted_at",
        "units AS in_stock",
        "explode(array(week, week + 1)) AS week",
    )
    sale_events_df = sales.filter("is_sale").selectExpr(
        *_STORE_PRODUCT_KEY, "week", "id", "at AS sold_at", "units AS units_sold"
    )
    within_week = (F.unix_micros("sold_at") - F.unix_micros("counted_at")).between(
        1, _WEEK_SECONDS * 1_000_000
    )
    return (
        skew_join(sale_events_df, stockouts_df, [*_STORE_PRODUCT_KEY, "week"])
        .filter(within_week)
        .withColumnRenamed("id", "sale_id")
    )


def stockout_writer(
    warehouse: Warehouse, counts: DataFrame, sales: DataFrame
) -> DataStreamWriter:
    """Join stockouts to sales of the same product in the same store within the next seven days.

    Both event types are stored in week partitions, and each micro-batch is joined to its own and adjacent weeks.
    This keeps the query stateless and matches rows however late they arrive.
    """
    matches_table = warehouse.table(SALES_AFTER_STOCKOUT)
    events_table = warehouse.table(STOCKOUT_EVENTS)

    def match_and_append_events(batch_df: DataFrame, batch_id: int) -> None:
        # Write the events last: until they are committed, a retry of this micro-batch produces the same matches.
        if progress := build_progress_metadata(matches_table, batch_id):
            stored_events_df = events_table.read(
                {
                    week + offset
                    for week in events_table.partitions_of(batch_df)
                    for offset in (-1, 0, 1)
                }
            )
            new_stockout_matches_df = _sales_after_stockout(
                batch_df, stored_events_df.unionByName(batch_df)
            )
            matches_table.append(
                new_stockout_matches_df.unionByName(
                    _sales_after_stockout(stored_events_df, batch_df)
                ),
                **progress,
            )
        if progress := build_progress_metadata(events_table, batch_id):
            events_table.append(batch_df, **progress)

    common_columns = (*_STORE_PRODUCT_KEY, "id", "row_created AS at")
    stockouts_df = counts.filter("in_stock <= 0").selectExpr(
        *common_columns, "false AS is_sale", "in_stock AS units"
    )
    sale_events_df = sales.filter("units_sold > 0").selectExpr(
        *common_columns, "true AS is_sale", "units_sold AS units"
    )
    events_df = (
        stockouts_df.unionByName(sale_events_df)
        .dropna()
        .withColumn("week", time_bucket("at", _WEEK_SECONDS))
    )
    return for_each_micro_batch(events_df, match_and_append_events)


def stream_stock_positions(
    spark: SparkSession,
    location: str,
    *,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the latest stock position per store and product by replaying the staged counts out of order.

    ``ran_out`` flags a product that was in stock at the previous count and is out of stock at the latest.
    """
    warehouse = open_target(spark, location, target)
    warehouse.table(STOCK_POSITIONS).reset()
    replay(
        partial(stock_position_writer, warehouse),
        split_by_hash(warehouse, STG_INVENTORY, deliveries),
    )
    return current_positions(warehouse.read(STOCK_POSITIONS)).selectExpr(
        *_STORE_PRODUCT_KEY,
        "latest.in_stock AS in_stock",
        "latest.row_created AS counted_at",
        "previous.in_stock AS previous_stock",
        "counts",
        "coalesce(latest.in_stock <= 0 AND previous.in_stock > 0, false) AS ran_out",
    )


def stream_sales_after_stockout(
    spark: SparkSession,
    location: str,
    *,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    target: str | None = None,
) -> DataFrame:
    """Replay staged counts and sales to detect sales of products recently counted as out of stock.

    A match indicates either an incorrect count or an unrecorded restock.
    """
    warehouse = open_target(spark, location, target)
    warehouse.table(SALES_AFTER_STOCKOUT).reset()
    inputs = [
        split_by_hash(warehouse, spec, deliveries)
        for spec in (STG_INVENTORY, STG_SALES)
    ]
    replay(partial(stockout_writer, warehouse), *inputs)
    return warehouse.read(SALES_AFTER_STOCKOUT)
