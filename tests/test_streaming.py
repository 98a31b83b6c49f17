"""Check that streaming results match batch results regardless of micro-batch boundaries or query failures."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import generate_edge_case_rows
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    query,
    rows_of,
    fail_after_first_commit,
    write_tables,
)
from tillhouse import streaming
from tillhouse.model.entities import PRODUCT, SALES
from tillhouse.model.tables import (
    DIM_PRODUCT,
    FACT_SALES,
    FEED_LINES,
    STG_INVENTORY,
    STG_PRODUCT,
    STG_SALES,
)
from tillhouse.plans import loading
from tillhouse.plans.loading.clock import DRY_RUN_TIME
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sql import expected_sql
from tillhouse.streaming import publishing, sales, stock
from tillhouse.streaming.replay import replay


def make_sales_writer(warehouse, stream):
    return publishing.fact_writer(warehouse, SALES, lambda: DRY_RUN_TIME, stream)


def product_writer(warehouse, stream):
    return publishing.dimension_writer(warehouse, PRODUCT, lambda: DRY_RUN_TIME, stream)


class MicroBatchRunner:
    """Run a streaming writer manually, one micro-batch at a time."""

    def __init__(self, spark, folder, make_writer, specs):
        self.spark = spark
        self.folder = folder
        self.make_writer = make_writer
        self.specs = specs

    def deliver(self, *dfs) -> None:
        for spec, df in zip(self.specs, dfs):
            df.write.mode("append").parquet(str(self.folder / spec.name))

    def run(self):
        streams = [
            self.spark.readStream.schema(spec.ddl).parquet(str(self.folder / spec.name))
            for spec in self.specs
        ]
        writer = self.make_writer(*streams).option(
            "checkpointLocation", str(self.folder / "checkpoint")
        )
        streaming_query = writer.trigger(availableNow=True).start()
        streaming_query.awaitTermination()
        return streaming_query


@pytest.fixture(scope="module")
def location(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("streamed"),
        **generate_edge_case_rows(seed=4) | {"fact_sales": []},
    )


def test_committed_but_uncheckpointed_batch_is_applied_once(spark, tables, tmp_path):
    warehouse = Warehouse(spark, tables(stg_inventory=[("a", 1, 1, 5), ("b", 1, 1, 0)]))
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        partial(stock.stock_position_writer, warehouse),
        [STG_INVENTORY],
    )
    runner.deliver(warehouse.read(STG_INVENTORY))
    with fail_after_first_commit(), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        runner.run()
    assert runner.run().lastProgress["batchId"] == 0
    positions_df = warehouse.read(stock.STOCK_POSITIONS)
    assert rows_of(positions_df, "counts", "latest.in_stock", "previous.in_stock") == [
        (2, 0, 5)
    ]


def test_new_query_restarts_batch_ids_and_compacts_positions(spark, tables):
    warehouse = Warehouse(
        spark, tables(stg_inventory=[("a", 1, 1, 5), ("b", 1, 1, 0), ("c", 1, 2, 7)])
    )
    inventory_df = warehouse.read(STG_INVENTORY)
    for batch_df in (inventory_df.filter("id > 1"), inventory_df.filter("id = 1")):
        replay(
            partial(stock.stock_position_writer, warehouse, compact_every=1), [batch_df]
        )
    positions_df = warehouse.read(stock.STOCK_POSITIONS)
    assert rows_of(positions_df, "counts", "latest.in_stock", "previous.in_stock") == [
        (1, 7, None),
        (2, 0, 5),
    ]


@pytest.mark.parametrize(
    "stream, batch",
    [
        (streaming.stream_publish_products, loading.publish_products),
    ],
)
def test_streaming_publish_matches_batch_rows_and_id_set(spark, odd, stream, batch):
    published_df = stream(spark, odd)
    for columns in (["id"], published_df.drop("id").columns):
        expected = query(
            odd, f"SELECT {', '.join(columns)} FROM ({expected_sql(batch)})"
        )
        assert_same_rows(published_df.select(columns).collect(), expected)


def test_redelivered_feed_lines_are_deduplicated_across_batches(spark, tables, target):
    lines_df = Warehouse(
        spark, tables(feed_lines=[(1, "sales", 1, "same"), (2, "sales", 1, "same")])
    ).read(FEED_LINES)
    warehouse = Warehouse(spark, target)
    replay(
        partial(publishing.feed_writer, warehouse),
        [lines_df.filter("line_id = 1"), lines_df.union(lines_df)],
    )
    assert rows_of(warehouse.read(FEED_LINES)) == rows_of(lines_df)


def test_batch_too_large_to_broadcast_writes_only_affected_keys(
    spark, tables, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.bloom.MAX_BROADCAST_KEYS", 0)
    warehouse = Warehouse(
        spark, tables(stg_inventory=[("a", 1, 1, 5), ("b", 1, 1, 0), ("c", 1, 2, 7)])
    )
    inventory_df = warehouse.read(STG_INVENTORY)
    replay(
        partial(stock.stock_position_writer, warehouse),
        [inventory_df.filter("id > 1"), inventory_df.filter("id = 1")],
    )
    assert rows_of(warehouse.read(stock.STOCK_POSITIONS), "product_key", "counts") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_stockout_join_is_stateless_and_matches_late_rows(spark, tables, tmp_path):
    week = timedelta(hours=168)
    inventory_rows = [
        (None, 1, 1, 0, 1, DEFAULT_TIMESTAMP + weeks * week) for weeks in (0, 50)
    ]
    delays = [timedelta(0), week, week + timedelta(microseconds=1), 50.5 * week]
    sales_rows = [
        (None, None, None, 1, 1, 1, 1, DEFAULT_TIMESTAMP + delay) for delay in delays
    ]
    warehouse = Warehouse(
        spark, tables(stg_inventory=inventory_rows, stg_sales=sales_rows)
    )
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        partial(stock.stockout_writer, warehouse),
        [STG_INVENTORY, STG_SALES],
    )
    for count_id, sales_filter in ((2, "true"), (1, "false")):
        inventory_df = warehouse.read(STG_INVENTORY).filter(f"id = {count_id}")
        runner.deliver(inventory_df, warehouse.read(STG_SALES).filter(sales_filter))
        assert runner.run().lastProgress["stateOperators"] == []
    assert rows_of(
        warehouse.read(stock.SALES_AFTER_STOCKOUT), "count_id", "sale_id"
    ) == [(1, 2), (2, 4)]


@pytest.mark.parametrize(
    "writer, source, table",
    [
        (product_writer, STG_PRODUCT, DIM_PRODUCT),
        (sales.daily_turnover_writer, STG_SALES, sales.DAILY_TURNOVER),
        (sales.basket_writer, STG_SALES, sales.BASKET_CONTENTS),
    ],
)
def test_late_row_rewrites_only_one_partition(spark, tables, writer, source, table):
    timestamps = [
        DEFAULT_TIMESTAMP + timedelta(days=31 * month) for month in (0, *range(10))
    ]
    location = tables(
        dim_product=[("1", "Puzzle", "Games", 2, 5)],
        stg_product=[
            (str(ts.month), "Kite", "Outdoor", 1, 2, -i)
            for i, ts in enumerate(timestamps)
        ],
        stg_sales=[
            (f"s{i}", ts.date(), "a", 1, 1, 1, 1, ts) for i, ts in enumerate(timestamps)
        ],
    )
    warehouse = Warehouse(spark, location)
    partition_sets = []
    for batch_filter in ("id > 1", "id = 1"):
        replay(
            partial(writer, warehouse), [warehouse.read(source).filter(batch_filter)]
        )
        partition_sets.append(set(warehouse.table(table).version().parts))
    before, after = partition_sets
    assert len(before) > 5 and len(before - after) == len(after - before) == 1
