"""End-to-end tests from staging to the four standard reports, checked against hand-calculated results."""

from decimal import Decimal

import pytest

from tests.support import rows_of, write_tables
from tests.toy_shop import APR_3, FEB_1, JAN_1, TOY_SHOP
from tillhouse.model.entities import INVENTORY, SALES
from tillhouse.model.tables import (
    DIM_PRODUCT,
    ERROR_LOG,
    FACT_INVENTORY,
    FACT_SALES,
    STAGING_TABLES,
    STG_PRODUCT,
)
from tillhouse.plans import baskets, loading, sales, stock
from tillhouse.plans.loading.load import LOAD_JOURNAL
from tillhouse.sources.warehouse import Warehouse


def collect_as_tuples(df) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting decimals to strings."""
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.collect()
    ]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Warehouse:
    location = write_tables(tmp_path_factory.mktemp("shop"), **TOY_SHOP)
    loading.run_warehouse_load(spark, location, target=location)
    return Warehouse(spark, location)


def test_publishes_first_valid_row_per_key(shop):
    assert rows_of(shop.read(FACT_SALES), "row_key", "units_sold") == [
        ("s1", 2),
        ("s2", 1),
        ("s3", 4),
        ("s4", 1),
        ("s8", 3),
    ]
    inventory_rows = rows_of(shop.read(FACT_INVENTORY), "row_key", "in_stock")
    assert inventory_rows == [("10-1", 5), ("10-2", 7), ("10-4", 2), ("20-1", 3)]


def test_rejected_rows_remain_in_quarantine_after_staging_purge(shop):
    assert all(shop.read(spec).isEmpty() for spec in STAGING_TABLES)
    rejected_rows = rows_of(
        shop.read(SALES.quarantine), "row_key", "receipt", "reasons"
    )
    assert rejected_rows == [
        ("s5", "d", "product"),
        ("s6", "d", "store"),
        ("s7", "d", "date"),
    ]
    assert rows_of(shop.read(INVENTORY.quarantine), "row_key", "reasons") == [
        ("99-1", "store")
    ]


def test_validation_errors_are_logged_before_repair(shop):
    error_log_df = shop.read(ERROR_LOG)
    assert rows_of(error_log_df, "ref_table", "ref_id", "error") == [
        ("dimProduct_stg", 3, "Invalid data: category is NULL"),
        ("dimProduct_stg", 3, "Invalid data: cost is negative or NULL"),
        ("dimProduct_stg", 3, "Invalid data: name is NULL"),
        ("dimProduct_stg", 3, "Invalid data: price is negative or NULL"),
        ("dimStores_stg", 2, "Invalid data: city is NULL"),
        ("dimStores_stg", 3, "Invalid data: location is NULL"),
        ("dimStores_stg", 3, "Invalid data: name is NULL"),
        ("factSales_stg", 5, "Invalid data: idProduct does not exist in dimProduct"),
    ]
    assert rows_of(error_log_df, "id") == [(error_id,) for error_id in range(1, 9)]


def test_load_journal_reconciles_row_counts(shop):
    assert rows_of(shop.read(LOAD_JOURNAL).drop("run_time")) == [
        ("inventory", 1, 4, 3, 0, 1, 3),
        ("inventory", 2, 2, 1, 1, 0, 4),
        ("product", 1, 3, 3, 0, 0, 3),
        ("product", 2, 2, 1, 1, 0, 4),
        ("sales", 1, 7, 4, 0, 3, 4),
        ("sales", 2, 2, 1, 1, 0, 5),
        ("store", 1, 3, 3, 0, 0, 3),
    ]


def test_units_sold_groups_by_product_name_and_sorts_by_month_name(spark, shop):
    assert collect_as_tuples(sales.units_sold(spark, shop.location)) == [
        ("North", "Kite", 2023, "January", 52, JAN_1, 4),
        ("North", "Puzzle", 2023, "February", 5, FEB_1, 4),
        ("North", "Puzzle", 2023, "January", 52, JAN_1, 2),
        ("South", "n/a", 2023, "April", 14, APR_3, 1),
    ]


def test_turnover_uses_latest_price(spark, shop):
    assert collect_as_tuples(sales.turnover_and_costs(spark, shop.location)) == [
        ("North", "Kite", 2023, 1, 52, JAN_1, "15.99", "7.50"),
        ("North", "Puzzle", 2023, 1, 52, JAN_1, "13.00", "4.98"),
        ("North", "Puzzle", 2023, 2, 5, FEB_1, "26.00", "9.96"),
        ("South", "n/a", 2023, 4, 14, APR_3, "0.00", "0.00"),
    ]


def test_basket_totals_and_averages(spark, shop):
    totals = sorted(collect_as_tuples(baskets.basket_totals(spark, shop.location)))
    assert totals == [("a", "28.99", 6, 3), ("b", "26.00", 4, 1), ("c", "0.00", 1, 1)]
    assert collect_as_tuples(baskets.basket_averages(spark, shop.location)) == [
        ("18.330000", "3.777222", 3)
    ]
    assert (
        collect_as_tuples(
            baskets.basket_averages(spark, shop.location, exact_items=True)
        )[0][2]
        == "3.666667"
    )


def test_stock_levels(spark, shop):
    levels = collect_as_tuples(stock.stock_levels(spark, shop.location))
    assert levels == [
        ("North", "Kite", 9),
        ("North", "Puzzle", 5),
        ("South", "Puzzle", 3),
    ]
