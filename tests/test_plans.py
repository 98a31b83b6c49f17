"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from tests.support import (
    plan_of,
)
from tillhouse.jobs import JOBS
from tillhouse.plans import baskets, quality, sales, stock
from tillhouse.plans.star import StarSchema

# Jobs whose entire computation is in the query plan of the returned DataFrame.
SINGLE_PLAN_JOBS = sorted(
    {
        *sales.__all__,
        *stock.__all__,
        *quality.__all__,
        "basket_totals",
        "basket_averages",
        "price_sales_as_of_batch",
    }
    - {"abc_product_classes", "similar_product_names"}
)


def get_scanned_columns(df, table: str) -> list[set[str]]:
    scans = re.findall(
        rf"FileScan parquet .*/{table}\.parquet.* ReadSchema: struct<(.*)>", plan_of(df)
    )
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_has_no_cartesian_product_python_udf_or_global_window(spark, chain, name):
    plan = plan_of(JOBS[name](spark, chain))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_reports_prune_unused_columns(spark, chain):
    units_df = sales.units_sold(spark, chain)
    assert get_scanned_columns(units_df, "fact_sales") == [
        {"date_key", "store_id", "product_id", "units_sold"}
    ]
    assert get_scanned_columns(units_df, "dim_product") == [{"id", "name"}]


def test_daily_report_shuffles_once_to_aggregate_and_once_to_sort(spark, chain):
    shuffles = re.findall(
        r"Exchange (\w+)partitioning", plan_of(sales.turnover_and_costs(spark, chain))
    )
    assert shuffles == ["range", "hash"]


def test_basket_averages_skip_unused_distinct_count(spark, chain):
    assert plan_of(baskets.basket_averages(spark, chain)).count("hashpartitioning") == 1


def test_dimensions_are_not_broadcast_unconditionally(spark, odd, nothing_is_small):
    assert "Broadcast" not in plan_of(sales.turnover_and_costs(spark, odd))


def test_top_products_scan_sales_once_and_limit_before_shuffle(spark, chain):
    report = sales.top_products_per_store(spark, chain)
    report.collect()
    final_plan = plan_of(report).partition("== Initial Plan ==")[0]
    assert final_plan.count("/fact_sales.parquet") == 1
    assert re.search(r"WindowGroupLimit .* 10, Partial", final_plan)


def test_stock_cover_pushes_date_filter_down_to_scan(spark, chain):
    assert re.search(
        r"FileScan .*DataFilters: \[.*date_key#\d+L >= Subquery",
        plan_of(stock.stock_cover(spark, chain)),
    )


def test_filter_is_pushed_down_through_salted_join(spark, chain, nothing_is_small):
    plan = plan_of(
        StarSchema(spark, chain).sales_with("category").where("units_sold > 0")
    )
    assert "salt" in plan and "GreaterThan(units_sold,0)" in plan
