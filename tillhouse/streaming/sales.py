"""Streaming metrics computed from sale lines."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import month_index, add_seconds, to_utc_date, week_start
from tillhouse.functions.money import TOTAL_TYPE, sales_measures
from tillhouse.model.entities import NULL_UNITS, PRODUCT_LOOKUP, SALES, UNKNOWN_PRODUCT
from tillhouse.model.tables import STG_SALES, derived_table
from tillhouse.operators.bloom import bloom_prefilter
from tillhouse.operators.frames import distinct_values
from tillhouse.operators.history import sessionize
from tillhouse.operators.merge import first_per_key, filter_new_rows, upsert
from tillhouse.operators.rules import violates_any
from tillhouse.operators.skew import skew_join
from tillhouse.plans.loading.resolve import flag_known_products, read_lookup_rows
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse, open_target
from tillhouse.streaming.replay import (
    DEFAULT_MICRO_BATCHES,
    split_by_hash,
    split_by_batch,
    replay,
)
from tillhouse.streaming.sinks import (
    partition_by_key_hash,
    for_each_micro_batch,
    build_progress_metadata,
)

BASKET_GAP_SECONDS = 30 * 60
ALERT_PERCENT = 8

_STORE_DAY_COLUMNS = {"store_key": "bigint", "sale_date": "date"}
_DAY_TOTAL_COLUMNS = {
    "lines": "bigint",
    "units": "bigint",
    "turnover": TOTAL_TYPE,
    "costs": TOTAL_TYPE,
}
DAILY_TURNOVER = derived_table(
    "live_daily_turnover",
    {**_STORE_DAY_COLUMNS, **_DAY_TOTAL_COLUMNS, "month": "int"},
    ("month",),
)
COUNTED_KEYS = partition_by_key_hash(
    derived_table("live_counted_keys", {"row_key": "string"})
)

_RECEIPT_KEY = ["store_key", "receipt"]
_BASKET_COLUMNS = {
    "store_key": "bigint",
    "receipt": "string",
    "opened_at": "timestamp",
    "last_line_at": "timestamp",
}
_BASKET_TOTAL_COLUMNS = {"lines": "bigint", "items": "bigint"}
BASKETS = derived_table(
    "live_baskets",
    {**_BASKET_COLUMNS, **_BASKET_TOTAL_COLUMNS, "products": "bigint", "week": "date"},
    ("week",),
)
BASKET_CONTENTS = derived_table(
    "live_basket_contents",
    {
        **_BASKET_COLUMNS,
        "product_key": "bigint",
        **_BASKET_TOTAL_COLUMNS,
        "week": "date",
    },
    ("week",),
)

ERROR_RATES = derived_table(
    "live_error_rates",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "staged": "bigint",
        "unknown_product": "bigint",
        "null_units": "bigint",
        "bad_rows": "bigint",
        "alert": "boolean",
    },
)


def _sum_columns(columns: Iterable[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _with_prices(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    by_product = read_lookup_rows(warehouse, PRODUCT_LOOKUP).groupBy("product_key")
    prices_df = by_product.agg(
        F.count("*").alias("holders"),
        F.min("price").alias("price"),
        F.min("cost").alias("cost"),
    )
    return skew_join(
        sales, prices_df.filter(F.col("holders") == 1).drop("holders"), "product_key"
    )


def daily_turnover_writer(warehouse: Warehouse, sales: DataFrame) -> DataStreamWriter:
    """Add each micro-batch to the totals per store and day, counting only the first row per business key.

    Only the month partitions with new sales in the micro-batch are rewritten.
    """
    totals_table = warehouse.table(DAILY_TURNOVER)
    counted_keys_table = warehouse.table(COUNTED_KEYS)

    def add_new_sales(batch_df: DataFrame, batch_id: int) -> None:
        uncounted_df = _with_prices(
            filter_new_rows(
                batch_df,
                counted_keys_table.read(counted_keys_table.partitions_of(batch_df)),
                "row_key",
            ),
            warehouse,
        )
        with Scratch(warehouse.spark) as scratch:
            new_sales_df = scratch.materialize(
                first_per_key(uncounted_df, "row_key", ["row_batch_id", "id"])
            )
            # Write the keys last: until they are committed, a retry of this micro-batch treats the same rows as new.
            if progress := build_progress_metadata(totals_table, batch_id):
                batch_totals_df = new_sales_df.groupBy(*_STORE_DAY_COLUMNS).agg(
                    F.count("*").alias("lines"), *sales_measures()
                )
                batch_totals_df = batch_totals_df.withColumn(
                    "month", month_index("sale_date")
                )
                months = totals_table.partitions_of(batch_totals_df)
                by_store_day = (
                    totals_table.read(months)
                    .unionByName(batch_totals_df)
                    .groupBy(*_STORE_DAY_COLUMNS, "month")
                )
                totals_table.replace_partitions(
                    months,
                    by_store_day.agg(*_sum_columns(_DAY_TOTAL_COLUMNS)),
                    **progress,
                )
            counted_keys_table.append(new_sales_df)

    valid_df = sales.dropna(subset=["row_key", *_STORE_DAY_COLUMNS, "units_sold"]).drop(
        "receipt", "row_created"
    )
    return for_each_micro_batch(valid_df, add_new_sales)


def merge_partial_baskets(partial_baskets_df: DataFrame) -> DataFrame:
    """Sessionize sale lines and partial baskets into merged baskets, with one row per basket and product."""
    sessionized_df = sessionize(
        partial_baskets_df,
        _RECEIPT_KEY,
        "opened_at",
        "last_line_at",
        BASKET_GAP_SECONDS,
    )
    merged_df = sessionized_df.groupBy(*_BASKET_COLUMNS, "product_key").agg(
        *_sum_columns(_BASKET_TOTAL_COLUMNS)
    )
    return merged_df.withColumn("week", week_start(to_utc_date("last_line_at")))


def _find_affected_weeks(contents_table: Table, lines_df: DataFrame) -> set[date]:
    """Return the week partitions of the sale lines and of any stored baskets they may merge with."""
    weeks = set(distinct_values(lines_df, week_start(to_utc_date("opened_at"))))
    if not weeks:
        return weeks
    time_bounds_df = lines_df.groupBy(_RECEIPT_KEY).agg(
        add_seconds(F.min("opened_at"), -BASKET_GAP_SECONDS).alias("since"),
        add_seconds(F.max("opened_at"), BASKET_GAP_SECONDS).alias("until"),
    )
    candidate_weeks = [
        week
        for week in contents_table.partitions()
        if week >= (min(weeks) - timedelta(weeks=1)).isoformat()
    ]
    stored_df = (
        bloom_prefilter(contents_table.read(candidate_weeks), lines_df, _RECEIPT_KEY)
        .select(*_BASKET_COLUMNS, "week")
        .distinct()
        .join(time_bounds_df, _RECEIPT_KEY)
    )
    return weeks.union(
        contents_table.partitions_of(
            stored_df.filter("last_line_at >= since AND opened_at <= until")
        )
    )


def basket_writer(warehouse: Warehouse, sales: DataFrame) -> DataStreamWriter:
    """Merge each micro-batch into baskets: sessions per store and receipt with gaps of at most 30 minutes.

    A late-arriving line can extend a stored basket or merge two. Baskets are partitioned by the week of their
    last line, and a micro-batch rewrites only its own weeks and those of the baskets it may affect.
    """
    baskets_table = warehouse.table(BASKETS)
    contents_table = warehouse.table(BASKET_CONTENTS)
    basket_aggs = [
        *_sum_columns(_BASKET_TOTAL_COLUMNS),
        F.count("product_key").alias("products"),
    ]

    def merge_lines(batch_df: DataFrame, batch_id: int) -> None:
        progress = build_progress_metadata(contents_table, batch_id)
        if not progress or not (
            weeks := _find_affected_weeks(contents_table, batch_df)
        ):
            return
        with Scratch(warehouse.spark) as scratch:
            merged_df = scratch.materialize(
                merge_partial_baskets(
                    contents_table.read(weeks).drop("week").unionByName(batch_df)
                )
            )
            # Write the contents table last, because a retry of this micro-batch recomputes from it.
            baskets_table.replace_partitions(
                weeks, merged_df.groupBy(*_BASKET_COLUMNS, "week").agg(*basket_aggs)
            )
            contents_table.replace_partitions(weeks, merged_df, **progress)

    lines_df = sales.dropna(subset=_RECEIPT_KEY).selectExpr(
        "store_key",
        "receipt",
        "row_created AS opened_at",
        "row_created AS last_line_at",
        "product_key",
        "1 AS lines",
        "coalesce(units_sold, 0) AS items",
    )
    return for_each_micro_batch(lines_df, merge_lines)


def error_rate_writer(warehouse: Warehouse, sales: DataFrame) -> DataStreamWriter:
    """Count sales rule violations over 24-hour windows sliding every six hours, and upsert the updated windows.

    State grows by only four small rows a day, so no watermark is needed. The product lookup is a
    snapshot taken when the writer is created, so restart the query after a load.
    """
    rates_table = warehouse.table(ERROR_RATES)
    by_window = flag_known_products(sales, warehouse).groupBy(
        F.window("row_created", "24 hours", "6 hours")
    )
    counts_df = by_window.agg(
        F.count("*").alias("staged"),
        F.count_if(violates_any(UNKNOWN_PRODUCT)).alias("unknown_product"),
        F.count_if(violates_any(NULL_UNITS)).alias("null_units"),
        F.count_if(violates_any(*SALES.rules)).alias("bad_rows"),
    )
    exceeds_threshold = 100 * F.col("bad_rows") > ALERT_PERCENT * F.col("staged")
    window_bounds = {
        "window_start": F.col("window.start"),
        "window_end": F.col("window.end"),
    }
    rates_df = counts_df.withColumns({**window_bounds, "alert": exceeds_threshold})

    def upsert_rates(batch_df: DataFrame, _: int) -> None:
        rates_table.overwrite(
            upsert(rates_table.read(), batch_df, "window_start").hint("rebalance")
        )

    return for_each_micro_batch(
        rates_df.select(ERROR_RATES.columns), upsert_rates
    ).outputMode("update")


def stream_daily_turnover(
    spark: SparkSession,
    location: str,
    *,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    target: str | None = None,
) -> DataFrame:
    """Replay the staged sales into running totals per store and day, ahead of the next load."""
    warehouse = open_target(spark, location, target)
    replay(
        partial(daily_turnover_writer, warehouse),
        split_by_batch(warehouse, STG_SALES, deliveries),
    )
    return warehouse.read(DAILY_TURNOVER).drop("month")


def stream_baskets(
    spark: SparkSession,
    location: str,
    *,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the baskets by replaying the staged sales. The latest baskets may be incomplete."""
    warehouse = open_target(spark, location, target)
    for spec in (BASKETS, BASKET_CONTENTS):
        warehouse.table(spec).reset()
    replay(
        partial(basket_writer, warehouse),
        split_by_batch(warehouse, STG_SALES, deliveries),
    )
    return warehouse.read(BASKETS).drop("week")


def stream_error_rates(
    spark: SparkSession,
    location: str,
    *,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    target: str | None = None,
) -> DataFrame:
    """Replay the staged sales as a stream and flag each window in which over 8% of rows are invalid."""
    warehouse = open_target(spark, location, target)
    replay(
        partial(error_rate_writer, warehouse),
        split_by_hash(warehouse, STG_SALES, deliveries),
    )
    return warehouse.read(ERROR_RATES)
