"""Boundary-value tests with hand-calculated results. The default product has a cost of 2 and a price of 5."""

from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, rows_of
from tests.toy_shop import MINIMAL_SHOP, TOY_SHOP
from tillhouse.model.tables import DIM_CALENDAR
from tillhouse.plans import (
    estimates,
    legacy,
    loading,
    maintenance,
    models,
    pricing,
    quality,
    sales,
    stock,
)
from tillhouse.sources.warehouse import Warehouse


def date_at_offset(number: int) -> date:
    """Return the date ``number`` days after Friday, 1 January 2021, which is in the last ISO week of 2020."""
    return date(2021, 1, 1) + timedelta(days=number)


def end_of_day(number: int) -> datetime:
    return datetime.combine(date_at_offset(number), time(23, 59), timezone.utc)


def make_sale_row(
    number: int,
    units: int,
    store: int = 1,
    product: int = 1,
    receipt: str = "r",
    published: int = 0,
) -> tuple:
    return None, number, receipt, store, product, units, 1, end_of_day(published)


def count(
    units: int, product: int = 1, number: int = 0, store: int = 1, batch: int = 1
) -> tuple:
    return None, store, product, units, batch, end_of_day(number)


CALENDAR = [
    (
        date_key,
        day,
        day.year,
        day.month,
        f"{day:%B}",
        f"{day:%Y-%m}",
        day.isocalendar().week,
        f"{day:%G-%V}",
    )
    for date_key, day in (
        (offset, date_at_offset(offset)) for offset in range(-370, 130)
    )
]


@pytest.fixture
def shop(tables):
    return lambda **overrides: tables(
        **MINIMAL_SHOP | {"dim_calendar": CALENDAR} | overrides
    )


def test_iso_week_is_not_split_at_year_boundary(spark, shop):
    location = shop(
        fact_sales=[
            make_sale_row(-1, 1),
            make_sale_row(2, 2),
            make_sale_row(3, 4),
            make_sale_row(3, 8, store=9),
        ]
    )
    units = {
        "year": {"2020": 1, "2021": 6},
        "month": {"2020-12": 1, "2021-01": 6},
        "week": {"2020-53": 3, "2021-01": 4},
        "day": {"2020-12-31": 1, "2021-01-03": 2, "2021-01-04": 4},
    }
    expected = [
        (grain, period, "North", "Puzzle", n, 5 * n, 2 * n)
        for grain in units
        for period, n in units[grain].items()
    ]
    assert rows_of(sales.sales_by_period(spark, location)) == sorted(expected)
    assert (
        rows_of(sales.sales_by_period(spark, location, grain="week")) == expected[4:6]
    )
    with pytest.raises(ValueError, match="not quarter"):
        sales.sales_by_period(spark, location, grain="quarter")


def test_return_rates_net_out_voids_only_on_same_receipt_and_day(spark, shop):
    sales_rows = [
        make_sale_row(0, 9, receipt="void"),
        make_sale_row(0, -9, receipt="void"),
        make_sale_row(0, 4),
        make_sale_row(1, -1),
        make_sale_row(31, -2),
    ]
    assert rows_of(sales.return_rates(spark, shop(fact_sales=sales_rows))) == [
        ("Games", date_at_offset(0), 4, 1, 5, 0.25),
        ("Games", date_at_offset(31), 0, 2, 10, None),
    ]


def test_store_growth_uses_exact_one_and_twelve_month_lags(spark, shop):
    location = shop(
        fact_sales=[
            make_sale_row(-366, 2),
            make_sale_row(-1, 1),
            make_sale_row(0, 3),
            make_sale_row(59, 4),
        ]
    )
    assert rows_of(sales.store_growth(spark, location)) == [
        (1, date_at_offset(-366), 10, None, None, None, 10),
        (1, date_at_offset(-31), 5, None, None, None, 15),
        (1, date_at_offset(0), 15, 5, 10, 0.5, 15),
        (1, date_at_offset(59), 20, None, None, None, 35),
    ]


def test_rolling_turnover_uses_7_and_28_day_windows(spark, shop):
    series = rows_of(
        sales.rolling_store_turnover(
            spark, shop(fact_sales=[make_sale_row(0, 1), make_sale_row(28, 2)])
        )
    )
    assert [row[1] for row in series] == [
        date_at_offset(offset) for offset in range(29)
    ]
    expected_at_bounds = {
        6: (0, 5, 5, 1),
        7: (0, 0, 5, 1),
        27: (0, 0, 5, 1),
        28: (10, 10, 10, 1),
    }
    assert {
        offset: series[offset][2:] for offset in expected_at_bounds
    } == expected_at_bounds


def test_outlier_day_requires_five_samples_and_score_above_five(spark, shop):
    friday_units = {
        1: (9, 10, 10, 11, 15),
        2: (9, 10, 10, 11, 16),
        3: (9, 10, 11, 99),
        4: (10, 10, 10, 10, 99),
    }
    sales_rows = [
        make_sale_row(7 * week, units, store)
        for store, weekly_units in friday_units.items()
        for week, units in enumerate(weekly_units)
    ]
    assert rows_of(sales.unusual_store_days(spark, shop(fact_sales=sales_rows))) == [
        (2, date_at_offset(28), 80, 50, 5, 6.0)
    ]


def test_sales_gap_requires_three_days_without_sales(spark, shop):
    sales_rows = [
        make_sale_row(0, 1),
        make_sale_row(3, 0),
        make_sale_row(7, -1),
        make_sale_row(5, 1, store=2),
        make_sale_row(4, 1, store=3),
    ]
    expected = [
        (1, date_at_offset(4), date_at_offset(6), 3, False),
        (3, date_at_offset(5), date_at_offset(7), 3, True),
    ]
    assert (
        rows_of(sales.store_sales_gaps(spark, shop(fact_sales=sales_rows))) == expected
    )


def test_stock_cover_uses_last_28_days_of_sales(spark, shop):
    location = shop(
        fact_sales=[
            make_sale_row(0, 9, product=2),
            make_sale_row(1, 4, product=3),
            make_sale_row(28, 4, product=4),
            make_sale_row(28, 1, product=5),
        ],
        fact_inventory=[
            count(0, 1, batch=2),
            count(9, 1),
            count(1, 2),
            count(3, 3),
            count(4, 4),
        ],
    )
    assert rows_of(stock.stock_cover(spark, location).drop("store_id")) == [
        (1, 0, 0, "out", None),
        (2, 1, 0, "idle", None),
        (3, 3, 4, "low", 21.0),
        (4, 4, 4, "ok", 28.0),
        (5, None, 1, "uncounted", None),
    ]


def test_stock_transfers_exclude_unknown_stores(spark, shop):
    location = shop(
        dim_store=MINIMAL_SHOP["dim_store"] + [("2", "South", "Vik", "Mall")],
        fact_sales=[make_sale_row(0, 3, store=2), make_sale_row(0, 9, store=9)],
        fact_inventory=[
            count(5),
            count(0, store=2),
            count(0, store=9),
            count(50, store=8),
        ],
    )
    assert rows_of(stock.stock_transfers(spark, location)) == [(1, 1, 2, 3)]


def test_dead_stock_requires_90_days_without_sales(spark, shop):
    location = shop(
        fact_sales=[
            make_sale_row(0, 1),
            make_sale_row(50, -1),
            make_sale_row(1, 1, product=2),
            make_sale_row(90, 1, product=9),
        ],
        fact_inventory=[count(3, 1), count(3, 2), count(1, 3), count(0, 4)],
    )
    assert rows_of(stock.dead_stock(spark, location)) == [
        (1, 1, 3, date_at_offset(0), 90, 6),
        (1, 3, 1, None, None, None),
    ]


def test_stock_movements_order_same_day_sales_after_stock_count(spark, shop):
    location = shop(
        fact_sales=[
            make_sale_row(-1, 16),
            make_sale_row(0, 1),
            make_sale_row(4, 2),
            make_sale_row(5, 4),
            make_sale_row(9, 8),
        ],
        fact_inventory=[count(99), count(10), count(6, number=5), count(20, number=9)],
    )
    expected = [
        (1, 1, date_at_offset(5), date_at_offset(0), 10, 6, 3, -1),
        (1, 1, date_at_offset(9), date_at_offset(5), 6, 20, 4, 18),
    ]
    assert rows_of(stock.stock_movements(spark, location)) == expected


def test_stock_turns_span_first_to_last_stock_count(spark, shop):
    location = shop(
        fact_sales=[
            make_sale_row(-3, 8),
            make_sale_row(-2, 1),
            make_sale_row(4, 2),
            make_sale_row(5, 4),
        ],
        fact_inventory=[
            count(10, number=-2),
            count(-5, number=3),
            count(1, 9, number=4),
            count(0, number=4, store=7),
        ],
    )
    yearly_turns = [
        (1, "Games", 2020, 40, 5, 2, 18.25, 27.375),
        (1, "Games", 2021, 60, 10, 4, 365 / 15, 36.5),
    ]
    assert_same_rows(
        stock.stock_turns(spark, location).collect(),
        [*yearly_turns, (7, "Games", 2021, 0, 0, 0, None, None)],
    )


@pytest.mark.parametrize(
    "grain, booked",
    [
        ("year", [(-366, 1, 0)]),
        ("month", [(-31, 1, 0), (0, 6, 2)]),
        ("week", [(-4, 3, 0), (24, 4, 0)]),
        ("day", [(-1, 1, 0), (0, 2, 2), (30, 4, 0)]),
    ],
)
def test_period_closes_after_seven_day_grace_period(spark, shop, grain, booked):
    sales_rows = [
        make_sale_row(-1, 1, published=6),
        make_sale_row(-1, 2, published=7),
        make_sale_row(30, 4, published=30),
        make_sale_row(31, 8, published=38),
    ]
    ledger_df = maintenance.close_sales_periods(
        spark, shop(fact_sales=sales_rows), grain=grain
    )
    assert rows_of(ledger_df) == [
        (date_at_offset(start), 1, 1, n, 5 * n, 2 * n, late, 5 * late)
        for start, n, late in booked
    ]


def test_suspicious_price_threshold_is_factor_of_ten(spark, shop):
    cost_price_pairs = [
        (10, "49.99"),
        (10, 50),
        ("0.10", "0.51"),
        ("0.10", "0.50"),
        ("0.60", 6),
        (6, 6),
        ("6.01", 6),
    ]
    staged_rows = [
        ("1", "Puzzle", "Games", cost, price, batch)
        for batch, (cost, price) in enumerate(cost_price_pairs)
    ]
    result_df = pricing.suspicious_prices(
        spark, shop(stg_product=staged_rows, fact_sales=[make_sale_row(0, 2)])
    )
    expected = [
        (2, "jump", 90),
        (4, "drop", -9),
        (5, "markup", 2),
        (7, "below_cost", 2),
    ]
    assert rows_of(result_df, "staged_id", "reasons", "restated_turnover") == expected


def test_detects_colliding_and_non_integer_dimension_keys(spark, shop):
    keys = ["7", " 007", "7.0", None, str(2**63), str(2**63 - 1)]
    location = shop(
        dim_product=[(key, "Kite", "Outdoor", 1, 2) for key in keys],
        stg_sales=[("s", date_at_offset(0), "r", 1, 7, 1)],
        stg_inventory=[("i", 7, 7, 1)],
    )
    actual = rows_of(
        quality.check_dimension_keys(spark, location),
        "id",
        "problem",
        "key_value",
        "blocked_rows",
    )
    non_integer_rows = [(row_id, "not_integer", None, 0) for row_id in (3, 4, 5)]
    assert actual == [(1, "collision", 7, 2), (2, "collision", 7, 2), *non_integer_rows]


def test_orphan_fact_is_counted_for_each_violated_foreign_key(spark, shop):
    location = shop(
        fact_sales=[
            make_sale_row(0, 1),
            make_sale_row(999, 3, store=9),
            make_sale_row(0, -1, store=9),
        ],
        fact_inventory=[count(4, 8)],
    )
    assert rows_of(quality.check_fact_references(spark, location)) == [
        ("fact_inventory", "product_id", 8, 1, 4, 1, 1),
        ("fact_sales", "date_key", 999, 1, 3, 1, 1),
        ("fact_sales", "store_id", 9, 2, 2, 1, 1),
    ]


def test_empty_string_is_not_counted_as_null(spark, shop):
    location = shop(
        stg_store=[
            ("1", "", "Vik", "Mall"),
            ("2", None, None, "Mall"),
            (None, "South", None, "Mall"),
        ]
    )
    actual = rows_of(
        quality.check_required_columns(spark, location).drop(
            "table_name", "row_batch_id"
        )
    )
    assert actual == [("city", 3, 2, 2), ("location", 3, 0, None), ("name", 3, 1, 2)]


def test_constraints_count_duplicate_keys_and_max_length_violations(spark, shop):
    location = shop(
        dim_store=[(None, "n" * length, "Vik", "Mall") for length in (49, 50, 51)]
    )
    violations = rows_of(
        quality.check_table_constraints(spark, location).filter("violations > 0")
    )
    assert violations == [
        ("dim_store", "business_key", "row_key", 2),
        ("dim_store", "max_length", "name", 1),
    ]


def test_feed_keys_must_be_unique_within_batch(spark, shop):
    lines = [
        (1, 1, "a|x"),
        (1, 1, "a|x"),
        (2, 2, "a|x"),
        (3, 1, "b|x"),
        (4, 1, "b"),
        (5, 1, "|x"),
        (6, 1, "|x"),
    ]
    location = shop(
        feed_lines=[(line_id, "store", batch, line) for line_id, batch, line in lines]
    )
    expected = [("store", 1, None, 2, 1, 5, 6), ("store", 1, "b", 2, 2, 3, 4)]
    assert rows_of(quality.check_unique_feed_keys(spark, location)) == expected


def test_error_log_summary_separates_distinct_errors_from_duplicates(spark, shop):
    entries = [
        ("t", "c", ref_id, batch, "any")
        for ref_id, batch in ((1, 1), (1, 1), (2, 1), (None, 1), (3, 5), (4, None))
    ]
    actual = rows_of(
        quality.error_log_summary(spark, shop(error_log=entries)).drop(
            "ref_table", "ref_column"
        )
    )
    assert actual == [(None, 1, 1, 0, None), (1, 4, 2, 1, None), (5, 1, 1, 0, 2)]


def test_quality_gate_allows_zero_amounts_and_unknown_stores(spark, shop):
    location = shop(
        stg_product=[(None, "", "", 0, 0, 1), ("2", None, "Games", "-0.01", 1, 2)],
        stg_sales=[
            ("s1", None, None, 9, 1, 0, 1),
            ("s2", date_at_offset(0), "r", 1, 2, 1, 2),
        ],
    )
    expected = [
        (table, batch, 1, batch - 1, batch == 2)
        for table in ("stg_product", "stg_sales")
        for batch in (1, 2)
    ]
    assert rows_of(quality.quality_gate(spark, location)) == expected
    assert (
        rows_of(quality.quality_gate(spark, location, batch_ids=[2])) == expected[1::2]
    )


def test_dimension_preview_flags_values_overwritten_by_repair(spark, shop):
    staged_rows = [
        ("1", "Puzzle", "Games", 2, 5),
        ("2", "puzzle", "Games", 2, 6),
        ("3", "Puzzle", None, 2, 5),
        ("03",),
    ]
    location = shop(
        dim_product=[(key, "Puzzle", "Games", 2, 5) for key in "123"],
        stg_product=staged_rows,
    )
    assert rows_of(quality.preview_dimension_changes(spark, location)) == [
        ("product", "03", "insert", None, False),
        ("product", "1", "same", None, False),
        ("product", "2", "update", "name,price", False),
        ("product", "3", "update", "category", True),
        ("store", "1", "untouched", None, False),
    ]


def test_sale_is_late_when_lag_is_at_least_two_days(spark, shop):
    lags = [-1, *[0] * 8, 1, *[2] * 8, 5, 9]
    location = shop(
        stg_sales=[
            (None, date_at_offset(0), "r", None, 1, 1, 1, end_of_day(lag))
            for lag in lags
        ]
    )
    assert rows_of(quality.late_sales_profile(spark, location)) == [
        (None, 20, 10, 1, 1, 5, 9)
    ]


def test_legacy_turnover_joins_different_product_and_rounds_price(spark, shop):
    products = [
        ("2", "Kite", "Outdoor", 1, "9.99"),
        ("01", "Puzzle", "Games", 1, "2.50"),
    ]
    location = shop(dim_product=products, fact_sales=[make_sale_row(0, 2)])
    expected = [
        ("Kite", 2021, Decimal("19.98"), 0, Decimal("-19.98")),
        ("Puzzle", 2021, 0, 6, 6),
    ]
    assert rows_of(legacy.turnover_literal_gap(spark, location)) == expected


def test_best_seller_threshold_is_one_in_500_sales_lines(spark, shop):
    sales_rows = (
        [make_sale_row(0, 1)] * 1496
        + [make_sale_row(0, 1, product=2)] * 3
        + [make_sale_row(0, units, product=3) for units in (9, 0, -1)]
    )
    best_sellers_df = estimates.approx_best_sellers(spark, shop(fact_sales=sales_rows))
    assert rows_of(best_sellers_df) == [(2021, 1, 1496, 1500), (2021, 2, 3, 1500)]


def test_basket_quantiles_preserve_precision_of_large_amounts(spark, shop):
    price = Decimal("1234567890123456.78")
    location = shop(
        dim_product=[("1", "Moon", "Outdoor", 1, price)],
        fact_sales=[make_sale_row(0, 1)],
    )
    assert (
        rows_of(estimates.approx_basket_quantiles(spark, location), "amount")
        == [(price,)] * 12
    )


def test_trend_requires_three_months_and_zero_fills_missing_months(spark, shop):
    sales_rows = [
        make_sale_row(0, 6),
        *(make_sale_row(offset, 2, product=2) for offset in (0, 31, 59)),
        make_sale_row(31, 1, product=3),
    ]
    trends_df = models.product_sales_trends(spark, shop(fact_sales=sales_rows))
    assert_same_rows(
        trends_df.collect(), [(1, 3, -3.0, 5.0, 0.75), (2, 3, 0.0, 2.0, None)]
    )


def test_monthly_report_uses_first_sale_per_key_and_latest_price(spark, tables):
    assert rows_of(loading.load_and_report_turnover(spark, tables(**TOY_SHOP))) == [
        ("North", "Kite", "2023-01", 4, Decimal("15.99"), Decimal("7.50")),
        ("North", "Puzzle", "2023-01", 2, 13, Decimal("4.98")),
        ("North", "Puzzle", "2023-02", 4, 26, Decimal("9.96")),
        ("South", "n/a", "2023-04", 1, 0, 0),
    ]


def test_republish_reports_late_arriving_dimensions_per_fact(spark, shop):
    store_product_keys = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]
    inventory_rows = [(f"{key}", *key, 5) for key in store_product_keys]
    location = shop(
        stg_product=[("2",)], stg_store=[("2",)], stg_inventory=inventory_rows
    )
    recovered_rows = rows_of(
        loading.republish_skipped_facts(spark, location), "staged_id", "waited_for"
    )
    assert recovered_rows == [(2, "product"), (3, "store"), (4, "both")]


def test_retry_backfills_calendar_for_given_date_range(spark, shop, target):
    location = shop(
        stg_sales=[
            (f"s{offset}", date_at_offset(offset), "r", 1, 1, 1)
            for offset in (9000, 9001)
        ]
    )
    recovered_df = loading.retry_rejected_facts(
        spark,
        location,
        start=date_at_offset(9000),
        end=date_at_offset(9000),
        target=target,
    )
    assert rows_of(recovered_df) == [("sales", "s9000", 1, 1, "date")]
    assert Warehouse(spark, target).read(DIM_CALENDAR).count() == len(CALENDAR) + 1
