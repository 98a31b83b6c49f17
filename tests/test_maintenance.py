"""Tests that corrections and extracts modify only the intended data in the stored tables."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import DEFAULT_TIMESTAMP, rows_of
from tests.toy_shop import JAN_1, MINIMAL_SHOP
from tillhouse.model.tables import DIM_PRODUCT, FACT_INVENTORY, FACT_SALES, TableSpec
from tillhouse.plans import loading, maintenance, pricing
from tillhouse.plans.maintenance.corrections import REMOVED_SALES
from tillhouse.plans.maintenance.duplicates import PRODUCT_MERGES
from tillhouse.plans.maintenance.extracts import SALES_SUMMARY, merge_into_summary
from tillhouse.plans.quality import check_table_constraints
from tillhouse.plans.sales import units_sold
from tillhouse.sources.warehouse import Warehouse


def get_partition_paths(warehouse: Warehouse, spec: TableSpec) -> dict[str, str]:
    return {part.partition: part.path for part in warehouse.table(spec).version().parts}


@pytest.fixture
def warehouse(spark, tables) -> Warehouse:
    """Warehouse with three sales batches, one per partition. Products 2, 3 and 4 are transitive duplicates."""
    duplicate_products = [
        ("2", "Kite", "Outdoor", 1, 2),
        ("3", " KITE", "Outdoor", 1, 2),
        ("03", "Glider", None, 1, 2),
    ]
    location = tables(
        **MINIMAL_SHOP
        | {"dim_product": MINIMAL_SHOP["dim_product"] + duplicate_products},
        fact_sales=[
            ("s1", 20230101, "a", 1, 1, 2, 1),
            ("s2", 20230201, "b", 1, 4, 3, 2),
            ("s3", 20230201, "b", 1, 1, 4, 2),
            ("s4", 20230101, "c", 1, 1, 5, 3),
        ],
        fact_inventory=[("i1", 1, 3, 6, 2)],
        stg_sales=[
            ("s3", JAN_1, "x", 9, 9, 0, 4),
            ("s3", JAN_1, "x", 9, 9, None, 5),
            ("s1", JAN_1, "a", 1, 1, 2, 4),
        ],
    )
    warehouse = Warehouse(spark, location)
    warehouse.table(FACT_SALES).overwrite(warehouse.read(FACT_SALES))
    return warehouse


def test_correction_rewrites_only_affected_partitions(spark, warehouse):
    paths_before = get_partition_paths(warehouse, FACT_SALES)
    maintenance.apply_sales_corrections(
        spark, warehouse.location, target=warehouse.location
    )
    paths_after = get_partition_paths(warehouse, FACT_SALES)
    assert {
        batch for batch in paths_after if paths_after[batch] != paths_before.get(batch)
    } == {"2", "4"}
    sales = rows_of(
        warehouse.read(FACT_SALES), "id", "receipt", "units_sold", "row_batch_id"
    )
    assert sales == [(1, "a", 2, 1), (2, "b", 3, 2), (3, "b", 0, 4), (4, "c", 5, 3)]


def test_rollback_drops_batch_without_rewriting_other_partitions(spark, warehouse):
    paths_before = get_partition_paths(warehouse, FACT_SALES)
    for expected_removed in ((2, 7), (0, 0)):
        report = maintenance.roll_back_fact_batch(
            spark, warehouse.location, batch_id=2, target=warehouse.location
        )
        assert ("fact_sales", 1, *expected_removed, 2, 7) in rows_of(report)
    assert get_partition_paths(warehouse, FACT_SALES) == {
        "1": paths_before["1"],
        "3": paths_before["3"],
    }
    assert warehouse.read(FACT_INVENTORY).isEmpty()


def test_product_merge_resolves_transitive_duplicates_and_preserves_facts(
    spark, warehouse
):
    maintenance.merge_duplicate_products(
        spark, warehouse.location, target=warehouse.location
    )
    assert rows_of(warehouse.read(PRODUCT_MERGES)) == [(3, 2), (4, 2)]
    assert rows_of(warehouse.read(DIM_PRODUCT), "id") == [(1,), (2,)]
    assert rows_of(warehouse.read(FACT_SALES), "units_sold", "product_id") == [
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 1),
    ]
    assert rows_of(warehouse.read(FACT_INVENTORY), "in_stock", "product_id") == [(6, 2)]
    assert warehouse.table(DIM_PRODUCT).last_id() == 4


def test_removed_duplicate_sales_are_archived_unchanged(spark, tables, target):
    location = tables(
        fact_sales=[
            (f"s{i}", 1, "a", 1, 1, 2, batch) for i, batch in enumerate([1, 1, 2])
        ]
    )
    for expected in ([(2, 1, 2)], []):
        assert (
            rows_of(
                maintenance.remove_double_loaded_sales(spark, location, target=target)
            )
            == expected
        )
    remaining, removed = (
        rows_of(Warehouse(spark, target).read(spec))
        for spec in (FACT_SALES, REMOVED_SALES)
    )
    assert len(remaining) == 2 and remaining + removed == rows_of(
        Warehouse(spark, location).read(FACT_SALES)
    )


def test_placeholder_members_include_orphan_sales_in_reports(spark, tables, target):
    location = tables(**MINIMAL_SHOP, fact_sales=[("s1", 20230101, "a", 5, 9, 2)])
    maintenance.add_placeholder_members(spark, location, target=target)
    assert rows_of(units_sold(spark, target)) == [
        ("n/a", "n/a", 2023, "January", 52, JAN_1, 2)
    ]
    assert Warehouse(spark, target).table(DIM_PRODUCT).last_id() == 9


def test_placeholder_members_satisfy_constraints(spark, tables, target):
    orphan_sales = [(f"s{product}", 20230101, "a", 5, product, 2) for product in (8, 9)]
    location = tables(
        dim_product=[(None, "Puzzle", "Games", 1, 2)], fact_sales=orphan_sales
    )
    maintenance.add_placeholder_members(spark, location, target=target)
    assert (
        check_table_constraints(spark, target).filter("violations > 0").collect() == []
    )


def test_late_arriving_sale_rewrites_only_its_summary_partition(warehouse):
    merge_into_summary(warehouse, [1, 2])
    paths_before = get_partition_paths(warehouse, SALES_SUMMARY)
    for _ in range(2):
        merge_into_summary(warehouse, [3])
    assert (
        get_partition_paths(warehouse, SALES_SUMMARY)["2023-02"]
        == paths_before["2023-02"]
    )
    summary = rows_of(
        warehouse.read(SALES_SUMMARY), "year_month", "product_id", "lines", "units"
    )
    assert summary == [("2023-01", 1, 2, 7), ("2023-02", 1, 1, 4), ("2023-02", 4, 1, 3)]


def test_summary_refresh_reflects_corrections_to_merged_sales(spark, warehouse):
    location = warehouse.location
    maintenance.refresh_sales_summary(spark, location, target=location)
    maintenance.apply_sales_corrections(spark, location, target=location)
    summary = maintenance.refresh_sales_summary(
        spark, location, target=location
    ).filter("year_month = '2023-02'")
    assert rows_of(summary, "product_id", "lines", "units") == [(1, 1, 0), (4, 1, 3)]


def test_summary_includes_sales_once_calendar_covers_their_date(spark, tables, target):
    sales = [
        (f"s{day}", 20230100 + day, "a", 1, 1, day, batch)
        for day, batch in ((1, 1), (2, 1), (3, 2))
    ]
    location = tables(**MINIMAL_SHOP, fact_sales=sales)
    for last_day, expected in ((1, (1, 1)), (2, (2, 3)), (2, (2, 3))):
        loading.extend_calendar(
            spark, location, start=JAN_1, end=date(2023, 1, last_day), target=target
        )
        summary = maintenance.refresh_sales_summary(spark, location, target=target)
        assert rows_of(summary, "lines", "units") == [expected]


def test_repeated_export_has_no_duplicates_when_read_as_plain_parquet(spark, warehouse):
    for _ in range(2):
        maintenance.export_sales_star(
            spark, warehouse.location, target=warehouse.location
        )
    export_dir = Path(warehouse.location.removeprefix("file:"), "sales_export", "data")
    assert sorted(folder.name for folder in export_dir.glob("*/")) == [
        "year_month=2023-01",
        "year_month=2023-02",
    ]
    assert rows_of(spark.read.parquet(str(export_dir)), "sale_id", "turnover") == [
        (1, 10),
        (2, 6),
        (3, 20),
        (4, 25),
    ]


def test_price_history_is_preserved_after_load(spark, tables, target):
    changes = [
        (
            "1",
            "Puzzle",
            "Games",
            2,
            price,
            price,
            DEFAULT_TIMESTAMP + timedelta(days=price),
        )
        for price in (6, 7)
    ]
    location = tables(**MINIMAL_SHOP, stg_product=changes)
    history_before = pricing.product_price_history(spark, location, target=target)
    assert rows_of(history_before, "version", "price", "is_current") == [
        (1, 5, False),
        (2, 6, False),
        (3, 7, True),
    ]
    loading.run_warehouse_load(spark, location, target=target)
    assert rows_of(
        pricing.product_price_history(spark, location, target=target)
    ) == rows_of(history_before)
