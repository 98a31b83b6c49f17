"""Tests that reports keep long names out of large shuffles and stay correct for edge-case rows."""

from hashlib import sha512

import pytest

from tests.support import assert_matches_sql, read_tables, settings, write_tables
from tests.test_task_sizes import operators
from tillhouse.operators import sizes
from tillhouse.plans import sales


def max_shuffle_bytes(df) -> int:
    plan = df._jdf.queryExecution().executedPlan()
    exchanges = [node for node in operators(plan) if node.nodeName() == "Exchange"]
    return max(
        exchange.metrics().apply("shuffleBytesWritten").value()
        for exchange in exchanges
    )


def make_long_name(seed: int) -> str:
    return sha512(str(seed).encode()).hexdigest()


@pytest.fixture(scope="module")
def calendar(test_data) -> list[dict]:
    return read_tables(test_data / "sf0.001")["dim_calendar"][:40]


def test_product_name_is_not_shuffled_per_store(spark, tmp_path, monkeypatch, calendar):
    date_key = calendar[0]["date_key"]
    sales_rows = [
        (None, date_key, "r", store, product, 1)
        for product in range(1, 101)
        for store in range(1, 21)
    ]
    location = write_tables(
        tmp_path,
        dim_calendar=calendar,
        dim_store=[
            (str(i), make_long_name(-i)[:50], "Leeds", "Mall") for i in range(20)
        ],
        dim_product=[(str(i), make_long_name(i), "Games", 1, 2) for i in range(100)],
        fact_sales=sales_rows,
    )
    monkeypatch.setattr(sales.periods, "summary_tasks", lambda *_: 16)
    report = assert_matches_sql(spark, sales.sales_by_period, location)
    assert max_shuffle_bytes(report) < 40 * len(sales_rows)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_period_totals_handle_nulls_and_duplicate_names_and_ids(
    spark, tables, monkeypatch, calendar, broadcast_limit
):
    # Synthetic data: duplicate, empty and null names, duplicate ids, and sales with no matching dimension row.
    names = [
        (1, "Kite"),
        (2, "Kite"),
        (3, None),
        (4, ""),
        (4, ""),
        (5, "kite"),
        (5, None),
        (None, "Kite"),
    ]
    ids = [*range(1, 7), None]
    date_keys = [calendar[0]["date_key"], calendar[-1]["date_key"], 0, None]
    location = tables(
        dim_calendar=[*calendar, calendar[0], {"date_key": 0}],
        dim_store=[{"id": key, "name": name} for key, name in names],
        dim_product=[
            {"id": key, "name": name, "cost": key if name else None, "price": 3}
            for key, name in names
        ],
        fact_sales=[
            (None, date_key, "r", store, product, units)
            for date_key, units in zip(date_keys * 2, [2, -1, None, 1, -2, 4, None, 1])
            for store in ids
            for product in ids
        ],
    )
    monkeypatch.setattr(sizes, "GROUPS_PER_TASK", 200)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_matches_sql(spark, sales.sales_by_period, location)


def test_period_totals_are_empty_without_sales(spark, tables):
    assert assert_matches_sql(spark, sales.sales_by_period, tables()).isEmpty()
