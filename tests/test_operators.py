"""Tests that compare the algorithmic operators with brute-force results on small random inputs."""

import statistics
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import DEFAULT_TIMESTAMP, assert_same_rows, rows_of
from tillhouse.operators.allocation import allocate
from tillhouse.operators.cooccurrence import frequent_pairs, frequent_sets
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.history import as_of_join, build_validity_periods, sessionize
from tillhouse.operators.pairs import tiled_pairs
from tillhouse.operators.quantiles import histogram_medians
from tillhouse.operators.typos import one_edit_pairs
from tillhouse.sources.scratch import materialize


@pytest.fixture
def frame(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


class TestCooccurrence:
    @pytest.fixture
    def baskets(self) -> list[list[int]]:
        rng = Random(1)
        return [
            sorted(rng.sample(range(30), rng.choice([1, 2, 3, 4, 5, 9, 16])))
            for _ in range(60)
        ]

    @pytest.fixture
    def items(self, frame, baskets):
        rows = [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        return frame(rows, "basket int, item int")

    @staticmethod
    def counted(baskets, size: int, min_baskets: int) -> dict[tuple, int]:
        counts = Counter(
            itemset for basket in baskets for itemset in combinations(basket, size)
        )
        return {
            itemset: count for itemset, count in counts.items() if count >= min_baskets
        }

    @pytest.mark.parametrize(
        "max_listed, min_baskets", [(100, 3), (5, 1), (5, 4), (1, 3)]
    )
    def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
        self, baskets, items, max_listed, min_baskets
    ):
        actual = {
            (a, b): count
            for a, b, count in frequent_pairs(items, min_baskets, max_listed).collect()
        }
        assert actual == self.counted(baskets, 2, min_baskets)

    @pytest.mark.parametrize("max_listed", [100, 4])
    def test_frequent_sets_are_exact_for_any_large_basket_threshold(
        self, baskets, items, max_listed
    ):
        actual = {
            tuple(itemset): count
            for itemset, count in frequent_sets(items, 3, 4, max_listed).collect()
        }
        assert any(len(itemset) == 4 for itemset in actual)
        assert actual == self.counted(baskets, 2, 3) | self.counted(
            baskets, 3, 3
        ) | self.counted(baskets, 4, 3)

    def test_huge_basket_is_probed_without_enumerating_its_pairs(
        self, spark, baskets, items
    ):
        huge_basket_df = spark.range(100_000).select(
            F.lit(-1).alias("basket"), F.col("id").cast("int").alias("item")
        )
        actual = {
            (a, b): count - 1
            for a, b, count in frequent_pairs(items.union(huge_basket_df), 3).collect()
        }
        assert actual == self.counted(baskets, 2, 2)


def test_tiled_pairs_returns_each_pair_once(frame):
    groups = {"big": range(23), "single": [5], "two": [9, 3]}
    df = frame(
        ((name, member) for name, members in groups.items() for member in members),
        "name string, member int",
    )
    expected = [
        (name, *pair)
        for name, members in groups.items()
        for pair in combinations(sorted(members), 2)
    ]
    assert rows_of(tiled_pairs(df, ["name"], "member", tile_size=4)) == sorted(expected)


def test_allocate_matches_unit_by_unit_allocation(frame):
    rng = Random(5)
    balances = [
        (key, party, rng.randint(-4, 4)) for key in range(12) for party in range(key)
    ]
    transfers = Counter()
    for key, rows in groupby(balances, key=lambda row: row[0]):
        queue = sorted(rows, key=lambda row: (-abs(row[2]), row[1]))
        senders, receivers = (
            [party for _, party, balance in queue for _ in range(sign * balance)]
            for sign in (1, -1)
        )
        transfers.update((key, *parties) for parties in zip(senders, receivers))
    result_df = allocate(
        frame(balances, "key int, party int, balance int"), "key", "party"
    )
    assert rows_of(result_df) == sorted(
        (*transfer, units) for transfer, units in transfers.items()
    )


def test_connected_components_on_path_star_and_cycle_graphs(frame):
    path = Random(2).sample(range(-100, 100), 200)
    star = [(1500, leaf) for leaf in range(1000, 1050)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2002, 2002)]
    result_df = connected_components(
        frame([*zip(path, path[1:]), *star, *cycle, (5000, 5000)], "a int, b int")
    )
    components = [path, [*range(1000, 1050), 1500], [2000, 2001, 2002]]
    assert rows_of(result_df) == sorted(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )


@pytest.mark.parametrize("edges_per_slice", [1000, 4])
def test_page_rank_with_and_without_hub_splitting(frame, edges_per_slice):
    edges = [(0, leaf, leaf) for leaf in range(1, 15)] + [(1, 2, 5), (20, 21, 1)]
    arcs = edges + [(b, a, weight) for a, b, weight in edges]
    degrees = Counter(a for a, _, _ in arcs)
    out_weights = {
        node: sum(weight for a, _, weight in arcs if a == node) for node in degrees
    }
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(7):
        inflows = {
            node: sum(scores[a] * w / out_weights[a] for a, b, w in arcs if b == node)
            for node in degrees
        }
        scores = {
            node: 0.15 / len(degrees) + 0.85 * inflow
            for node, inflow in inflows.items()
        }
    ranks_df = page_rank(
        frame(edges, "a int, b int, weight int"), 7, 0.85, edges_per_slice
    )
    assert_same_rows(
        ranks_df.collect(),
        [(node, degrees[node], score) for node, score in scores.items()],
    )


def test_one_edit_pairs_matches_brute_force(frame):
    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("a🎈é", repeat=size)
    ]
    actual = one_edit_pairs(frame(((text,) for text in texts), "text string")).collect()
    expected = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_histogram_medians_are_exact_across_buckets(frame):
    rng = Random(3)
    amounts = [
        Decimal(cents) / 100 for cents in (-25001, -1, 0, 1, 9999, 10000, 10001, 123457)
    ]
    groups = {size: rng.choices(amounts, k=size) for size in range(1, 30)}
    df = frame(
        ((size, value) for size in groups for value in groups[size]),
        "size int, amount decimal(38,2)",
    )
    medians_df = histogram_medians(
        df.groupBy("size", "amount").count(), ["size"], "amount"
    )
    assert rows_of(medians_df) == [
        (size, statistics.median(values)) for size, values in groups.items()
    ]


def test_validity_periods_are_merged_across_hour_boundaries(frame):
    rng = Random(4)
    rows, expected = [], []
    for key in range(8):
        times = [
            DEFAULT_TIMESTAMP + timedelta(minutes=minute)
            for minute in sorted(rng.sample(range(600), 1 + 6 * key))
        ]
        observations = [(time, rng.choice([1, 1, 1, 2, None])) for time in times]
        changes = [
            next(run)
            for _, run in groupby(observations, key=lambda observation: observation[1])
        ]
        end_times = [time for time, _ in changes[1:]] + [None]
        rows += [(key, *observation) for observation in observations]
        expected += [
            (key, i + 1, price, time, end_times[i])
            for i, (time, price) in enumerate(changes)
        ]
    periods_df = build_validity_periods(
        frame(rows, "key int, seen timestamp, price int"), "key", "seen", ["price"]
    )
    assert_same_rows(periods_df.collect(), expected)


def test_as_of_join_uses_latest_version_at_or_before_row_time(frame):
    version_rows = [
        (1, None, "old"),
        (1, 5, "new"),
        (2, 5, "only"),
        (None, 1, "keyless"),
    ]
    versions_df = frame(version_rows, "key int, time int, name string")
    events_df = frame(
        [(1, 4), (1, 5), (1, 5), (2, 4), (2, 9), (None, 9)], "key int, time int"
    )
    assert rows_of(as_of_join(events_df, versions_df, "key", "time")) == [
        (None, 9, None),
        (1, 4, "old"),
        (1, 5, "new"),
        (1, 5, "new"),
        (2, 4, None),
        (2, 9, "only"),
    ]


def test_sessionize_merges_nested_intervals_and_treats_max_gap_as_inclusive(frame):
    def make_row(*seconds: int) -> tuple:
        return (
            "key",
            *(DEFAULT_TIMESTAMP + timedelta(seconds=second) for second in seconds),
        )

    intervals = [
        make_row(0, 500),
        make_row(100, 110),
        make_row(400, 400),
        make_row(560, 560),
        make_row(621, 630),
    ]
    sessions_df = sessionize(
        frame(intervals, "key string, start timestamp, end timestamp"),
        ["key"],
        "start",
        "end",
        60,
    )
    assert rows_of(sessions_df) == [make_row(0, 560)] * 4 + [make_row(621, 630)]
