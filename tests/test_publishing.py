"""Tests for what each load step writes to the stored tables and how it behaves on a rerun."""

from datetime import date
from decimal import Decimal
from inspect import signature

import pytest
from pyspark.errors import SparkRuntimeException
from tests.support import (
    DEFAULT_TIMESTAMP,
    Stopped,
    rows_of,
    stopping_before_commit,
    write_tables,
)
from tests.toy_shop import JAN_1, MINIMAL_SHOP, TOY_SHOP
from tillhouse.model.entities import SALES
from tillhouse.model.tables import (
    DIM_CALENDAR,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_INVENTORY,
    FACT_SALES,
    STG_PRODUCT,
    STG_SALES,
    STG_STORE,
)
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans import legacy, loading
from tillhouse.plans.loading.clock import DRY_RUN_TIME
from tillhouse.plans.loading.initialize import create_tables
from tillhouse.plans.loading.recovery import retry_rejected
from tillhouse.plans.loading.staging import stage_batch
from tillhouse.sources.warehouse import Warehouse


def test_publishing_older_batch_overwrites_newer_values(spark, tables, target):
    location = tables(
        stg_product=TOY_SHOP["stg_product"],
        dim_product=[("1", "Puzzle", "Games", 1, 1, 500)],
    )
    for batch_id, price in ((2, "6.50"), (1, "5.50")):
        products_df = loading.publish_products(
            spark, location, batch_ids=[batch_id], target=target
        )
        puzzle_rows = rows_of(
            products_df.filter("row_key = '1'"),
            "id",
            "price",
            "row_batch_id",
            "row_created",
        )
        assert puzzle_rows == [(1, Decimal(price), batch_id, DEFAULT_TIMESTAMP)]


def test_interrupted_upsert_leaves_dimension_unchanged(spark, tables):
    location = tables(**TOY_SHOP | MINIMAL_SHOP)
    with stopping_before_commit(f"{location}/dim_product"), pytest.raises(Stopped):
        loading.publish_products(spark, location, target=location)
    assert rows_of(
        Warehouse(spark, location).read(DIM_PRODUCT), "row_key", "price"
    ) == [("1", 5)]


def test_retry_loads_quarantined_sale_after_product_arrives(spark, tables, target):
    location = tables(
        **MINIMAL_SHOP,
        stg_product=[("7", "Kite", "Outdoor", 1, 2, 2)],
        stg_sales=[("s1", JAN_1, "a", 1, 7, 4, 1)],
    )
    loading.run_warehouse_load(spark, location, target=target)
    warehouse = Warehouse(spark, target)
    assert warehouse.read(FACT_SALES).isEmpty()
    assert rows_of(retry_rejected(warehouse, SALES, DRY_RUN_TIME)) == [
        ("sales", "s1", 1, 1, "product")
    ]
    assert retry_rejected(warehouse, SALES, DRY_RUN_TIME).isEmpty()
    assert rows_of(
        warehouse.read(FACT_SALES), "row_key", "product_id", "units_sold"
    ) == [("s1", 2, 4)]


def test_purge_deletes_one_batch_from_specified_tables(spark, tables, target):
    location = tables(**TOY_SHOP)
    for batch_id in (1, 1, 77):
        remaining_df = loading.purge_batch(
            spark,
            location,
            batch_id=batch_id,
            tables=["stg_store", "stg_sales"],
            target=target,
        )
        assert rows_of(remaining_df) == [
            ("stg_sales", 8, "s1", 2),
            ("stg_sales", 9, "s8", 2),
        ]
    warehouse = Warehouse(spark, target)
    assert warehouse.read(STG_STORE).columns == STG_STORE.columns
    assert warehouse.read(STG_PRODUCT).count() == 5
    assert Warehouse(spark, location).read(STG_SALES).count() == 9


def test_purge_rejects_published_tables(spark, tables):
    with pytest.raises(ValueError, match="not fact_sales"):
        loading.purge_batch(spark, tables(), tables=["fact_sales"])


def test_init_warehouse_is_idempotent(spark, tables, target):
    location = tables(**TOY_SHOP)
    for _ in range(2):
        assert ("stg_sales", 9, 0, 9, 9) in rows_of(
            loading.init_warehouse(spark, location, target=target)
        )
    assert rows_of(Warehouse(spark, target).read(STG_SALES)) == rows_of(
        Warehouse(spark, location).read(STG_SALES)
    )


def test_init_warehouse_rejects_same_source_and_target(spark, tables):
    location = tables(**TOY_SHOP)
    with pytest.raises(ValueError, match="another folder"):
        loading.init_warehouse(spark, location, target=location)


def test_feed_lines_can_be_restaged_into_recreated_tables(spark, tables):
    warehouse = Warehouse(
        spark, tables(feed_lines=[(1, "store", 1, "7|North|Vik|Mall")])
    )
    for _ in range(2):
        create_tables(warehouse)
        loading.stage_store_feed(spark, warehouse.location, target=warehouse.location)
        assert rows_of(warehouse.read(STG_STORE), "id", "row_key") == [(1, "7")]


def test_init_warehouse_rejects_invalid_rows_before_dropping_tables(
    spark, tables, tmp_path
):
    existing_location = write_tables(tmp_path / "existing", **MINIMAL_SHOP)
    with pytest.raises(
        ConstraintError, match="dim_store: 1 rows break the required constraint on city"
    ):
        loading.init_warehouse(
            spark,
            tables(dim_store=[("1", "North", None, "Mall")]),
            target=existing_location,
        )
    assert Warehouse(spark, existing_location).read(DIM_PRODUCT).count() == 1


def test_duplicate_null_keys_warn_by_default_and_raise_in_strict_mode(
    spark, tables, caplog
):
    location = tables(dim_store=[(None, "North", "Vik", "Mall")] * 2)
    expected_message = "dim_store: 1 rows break the business_key constraint on row_key"
    assert ("dim_store", 2) in rows_of(
        loading.init_warehouse(spark, location), "table_name", "rows_loaded"
    )
    assert expected_message in caplog.text
    with pytest.raises(ConstraintError, match=expected_message):
        loading.init_warehouse(spark, location, strict=True)


def test_calendar_weeks_use_iso_year(spark, tables):
    added_df = loading.extend_calendar(
        spark, tables(), start=date(2021, 1, 3), end=date(2021, 1, 4)
    )
    assert rows_of(added_df) == [
        (20210103, date(2021, 1, 3), 2021, 1, "January", "2021-01", 53, "2020-53", 0),
        (20210104, date(2021, 1, 4), 2021, 1, "January", "2021-01", 1, "2021-01", 0),
    ]


class TestStagingADataFrame:
    COLUMNS = "row_key string, sale_date date, receipt string, store_key int, product_key int, units_sold int"

    def test_id_sequence_continues_after_purge(self, spark, tables):
        warehouse = Warehouse(spark, tables(stg_sales=TOY_SHOP["stg_sales"]))
        warehouse.table(STG_SALES).delete_batches([1, 2])
        batch_df = spark.createDataFrame([("s1", JAN_1, None, 1, 1, -5)], self.COLUMNS)
        for _ in range(2):
            stage_batch(warehouse, SALES, batch_df, 3, DRY_RUN_TIME)
        assert rows_of(warehouse.read(STG_SALES)) == [
            (10, "s1", JAN_1, None, 1, 1, -5, 3, DRY_RUN_TIME)
        ]

    @pytest.mark.parametrize(
        "row, complaint",
        [
            (("s1", JAN_1, "a", 1, 1, 2), "business_key"),
            ((None, JAN_1, "a", 1, 1, 2), "required constraint on row_key"),
            (("s2", JAN_1, "r" * 21, 1, 1, 2), "max_length constraint on receipt"),
            (("s2", JAN_1, "a", 1, 1, 40_000), "type constraint on units_sold"),
        ],
    )
    def test_constraint_violation_rejects_entire_batch(
        self, spark, tables, row, complaint
    ):
        warehouse = Warehouse(spark, tables())
        batch_df = spark.createDataFrame(
            [("s1", JAN_1, "a", 1, 1, 1), row], self.COLUMNS
        )
        with pytest.raises(ConstraintError, match=complaint):
            stage_batch(warehouse, SALES, batch_df, 1, DRY_RUN_TIME)
        assert warehouse.read(STG_SALES).isEmpty()


class TestLegacyConventions:

    def test_net_zero_basket_raises_only_with_fail_on_empty_basket(self, spark, tables):
        location = tables(
            **MINIMAL_SHOP,
            fact_sales=[("s1", 1, "void", 1, 1, 2), ("s2", 1, "void", 1, 1, -2)],
        )
        assert rows_of(legacy.basket_averages_literal(spark, location)) == [
            (0, None, 0)
        ]
        with pytest.raises(SparkRuntimeException, match="cancel out on receipt void"):
            legacy.basket_averages_literal(
                spark, location, fail_on_empty_basket=True
            ).collect()
