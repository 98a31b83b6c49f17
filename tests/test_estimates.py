"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from tests.support import query, rows_of
from tillhouse.model.tables import FACT_SALES
from tillhouse.plans import baskets, estimates
from tillhouse.plans.estimates.sketches import PERCENTS, flag_maybe_published
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(params=["chain", "odd"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_at_every_grouping_level(spark, location):
    exact_rows = query(
        location,
        """
        SELECT ['store_month', 'store', 'month', 'all'][1 + grouping(store_id, year_month)], store_id, year_month,
               count(*), count(DISTINCT receipt), count(DISTINCT product_id)
        FROM fact_sales JOIN dim_calendar USING (date_key) WHERE year_month IS NOT NULL
        GROUP BY CUBE (store_id, year_month)
        """,
    )
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_distinct_baskets(spark, location).collect()
    }
    assert {group: counts[0] for group, counts in actual.items()} == {
        row[:3]: row[3] for row in exact_rows
    }
    for row in exact_rows:
        for estimate, exact_count in zip(actual[row[:3]][1:], row[4:]):
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                0.05 * exact_count, 2
            )


def test_quantiles_are_observed_values_within_rank_error(spark, location):
    amounts_by_store = defaultdict(list)
    statement = """
        SELECT store_id, sum(units_sold * price) FROM fact_sales JOIN dim_product p ON p.id = product_id
        GROUP BY store_id, receipt ORDER BY 2
    """
    for store, amount in query(location, statement):
        amounts_by_store[store].append(amount)
        amounts_by_store[None].append(amount)
    actual = rows_of(estimates.approx_basket_quantiles(spark, location))
    assert {row[:2] for row in actual} == {
        (store, percent) for store in amounts_by_store for percent in PERCENTS
    }
    for store, percent, count, amount in actual:
        ranks = [
            rank
            for rank, value in enumerate(amounts_by_store[store], 1)
            if value == amount
        ]
        assert count == len(amounts_by_store[store])
        assert (
            min(abs(rank - count * percent / 100) for rank in ranks)
            <= 0.002 * count + 1
        )
    assert all(
        lower[3] <= upper[3]
        for lower, upper in zip(actual, actual[1:])
        if lower[0] == upper[0]
    )


def test_store_overlap_approximates_jaccard_similarity(spark, location):
    statement = "SELECT store_id, list(product_id) FROM fact_sales WHERE units_sold > 0 GROUP BY 1 ORDER BY 1"
    product_sets = {
        store: set(products) for store, products in query(location, statement)
    }
    actual = rows_of(estimates.approx_store_overlap(spark, location))
    assert [row[:2] for row in actual] == list(combinations(product_sets, 2))
    for a, b, overlap in actual:
        assert overlap == pytest.approx(
            len(product_sets[a] & product_sets[b])
            / len(product_sets[a] | product_sets[b]),
            abs=0.03,
        )


def test_store_overlap_with_product_sets_larger_than_signature(spark, tables):
    products_by_store = {
        1: range(20_000),
        2: [*range(20_000), *range(50)],
        3: range(10_000, 30_000),
        4: [-1],
    }
    sales = [
        (None, 1, "a", store, product, 1)
        for store, products in products_by_store.items()
        for product in products
    ]
    overlaps = estimates.approx_store_overlap(spark, tables(fact_sales=sales)).collect()
    actual = {(a, b): overlap for a, b, overlap in overlaps}
    assert (actual[1, 2], actual[1, 4]) == (1, 0)
    assert actual[1, 3] == pytest.approx(1 / 3, abs=0.03)


def test_key_screening_has_no_false_negatives(spark, location, target):
    published_keys = {
        key for (key,) in query(location, "SELECT row_key FROM fact_sales")
    }
    screened_df = estimates.screen_published_keys(spark, location, target=target)
    expected_ids = query(
        location, "SELECT id FROM stg_sales WHERE row_key IS NOT NULL ORDER BY id"
    )
    assert rows_of(screened_df, "staged_id") == expected_ids
    key_flags = set(rows_of(screened_df, "row_key", "maybe_published"))
    new_key_flags = [flagged for key, flagged in key_flags if key not in published_keys]
    assert all(flagged for key, flagged in key_flags if key in published_keys)
    assert sum(new_key_flags) <= 0.02 * len(new_key_flags) + 5
    assert sum(
        file.stat().st_size for file in Path(target).rglob("*.parquet")
    ) < 4 * len(published_keys)

    warehouse = Warehouse(spark, target)
    warehouse.table(FACT_SALES).reset()
    assert (
        set(rows_of(flag_maybe_published(warehouse, screened_df.select("row_key"))))
        == key_flags
    )


def test_samples_ten_percent_of_receipts_with_all_their_lines(spark, location):
    sales = query(
        location,
        "SELECT id, receipt, date_key, store_id, product_id, units_sold, 10 FROM fact_sales",
    )
    sample = rows_of(baskets.sample_baskets(spark, location))
    sampled_receipts = {row[1] for row in sample}
    assert sample == sorted(row for row in sales if row[1] in sampled_receipts)
    strata = query(
        location,
        """
        SELECT list(DISTINCT receipt) FROM (SELECT *, count(*) OVER (PARTITION BY receipt) AS lines FROM fact_sales)
        GROUP BY GROUPING SETS ((), (store_id), (lines))
        """,
    )
    for (receipts,) in strata:
        assert abs(
            len(sampled_receipts.intersection(receipts)) - len(receipts) / 10
        ) <= 2 + 1.5 * math.sqrt(len(receipts))
