from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import plan_of, rows_of, settings
from tillhouse.llm.mixing import compute_capped_weights, mix_sources, to_integer_weights


def make_sources_df(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(sources)), "doc_id bigint, source string"
    ).coalesce(2)


@pytest.mark.parametrize(
    "weights",
    [{"hot": 12, **dict.fromkeys("abcdefgh", 1)}, {"a": 0.45, None: 0.35, "c": 0.2}],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, weights):
    mixed_df = mix_sources(
        make_sources_df(spark, dict.fromkeys(weights, 240)), weights, block_size=3
    )
    rows = sorted(mixed_df.collect(), key=lambda row: row["position"])
    selected_rows = [row for row in rows if row["selected"]]
    assert sorted(row["doc_id"] for row in rows) == list(range(240 * len(weights)))
    assert [row["position"] for row in selected_rows] == list(range(len(selected_rows)))
    assert max(Counter(row["source"] for row in selected_rows).values()) == 240
    assert "Python" not in plan_of(mixed_df)

    shares = {
        source: Fraction(weights[source] / sum(weights.values())).limit_denominator()
        for source in weights
    }
    block_counts = Counter()
    for slot, row in enumerate(selected_rows[::3]):
        eligible_sources = [
            source
            for source in weights
            if block_counts[source] // shares[source] <= slot
        ]
        earliest_deadline = min(
            -((block_counts[source] + 1) // -shares[source])
            for source in eligible_sources
        )
        assert (
            row["release"] <= row["slot"] == slot < row["deadline"] == earliest_deadline
        )
        block_counts[row["source"]] += 1
        assert all(
            abs(block_counts[source] - share * (slot + 1)) < 1
            for source, share in shares.items()
        )


@pytest.mark.parametrize(
    "turns",
    [(7919, 4001, 1009, 997, 211, 29, 13), (999_999_999_989, 31_415_926_535, 10**11)],
)
def test_schedule_frames_match_sequential_reference_at_exact_weights(spark, turns):
    period = sum(turns)
    block_counts = [0] * len(turns)
    expected = []
    for slot in range(16_000):
        eligible_indices = [
            i
            for i, weight in enumerate(turns)
            if block_counts[i] * period // weight <= slot
        ]
        chosen_index = min(
            eligible_indices,
            key=lambda i: -(-(block_counts[i] + 1) * period // turns[i]),
        )
        expected.append((slot, f"s{chosen_index}", block_counts[chosen_index]))
        block_counts[chosen_index] += 1
        assert all(
            abs(n_blocks * period - weight * (slot + 1)) < period
            for n_blocks, weight in zip(block_counts, turns)
        )

    sources = [f"s{i}" for i in range(len(turns))]
    mixed_df = mix_sources(
        make_sources_df(spark, dict(zip(sources, block_counts))),
        dict(zip(sources, turns)),
        block_size=1,
    )
    assert rows_of(mixed_df, "slot", "source", "block") == expected


def test_sources_below_cap_keep_all_documents(spark):
    sizes = {"hot": 9001, "a": 2003, "b": 1511, "c": 67}
    documents_df = make_sources_df(spark, sizes)
    mixed_df = mix_sources(
        documents_df, *compute_capped_weights(documents_df, block_size=1), block_size=1
    )
    assert dict(
        mixed_df.filter("selected").groupBy("source").count().collect()
    ) == sizes | {"hot": 3146}


def test_order_depends_on_seed_but_not_partitioning(spark):
    documents_df = make_sources_df(spark, {"a": 100, "b": 50})
    weights = {"a": 2, "b": 1}
    baseline = rows_of(mix_sources(documents_df, weights))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows_of(mix_sources(documents_df.repartition(5), weights)) == baseline
    assert rows_of(mix_sources(documents_df, weights, seed=1)) != baseline


def test_supports_weighting_by_token_count(spark):
    documents_df = make_sources_df(spark, {"short": 400, "long": 50})
    with_tokens_df = documents_df.withColumn(
        "tokens", F.when(F.col("source") == "long", 50).otherwise(5)
    )
    mixed_df = mix_sources(
        with_tokens_df, {"short": 1, "long": 1}, block_size=100, size_column="tokens"
    )
    assert rows_of(mixed_df.filter("selected").groupBy("source").sum("tokens")) == [
        ("long", 2000),
        ("short", 2000),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, None),
        (1, None),
        (2, "banned"),
        (3, "stray"),
        (4, "lost"),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id bigint, source string")
    documents_df = documents_df.withColumns(
        {name: F.lit(name) for name in ("lane", "document", "slot", "a.b")}
    )
    mixed_df = mix_sources(
        documents_df,
        {"a": 1, None: 1, "banned": 0, "absent": 9},
        others=1,
        block_size=1,
    )
    assert rows_of(mixed_df.select("lane", "document", "`a.b`").distinct()) == [
        ("lane", "document", "a.b")
    ]
    pooled_df = mixed_df.replace({"stray": "other", "lost": "other"}, subset="source")
    round_robin_rows = [
        (position, source, True)
        for position, source in enumerate([None, "a", "other"] * 2)
    ]
    assert rows_of(pooled_df, "position", "source", "selected") == [
        (None, "banned", False),
        *round_robin_rows,
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_sources_df(spark, {})
    assert mix_sources(empty_df, *compute_capped_weights(empty_df)).collect() == []


def test_large_source_is_capped_at_mean_source_size(spark):
    quotas_df, others_weight = compute_capped_weights(
        make_sources_df(spark, {"hot": 296, None: 60, "b": 40, "x": 1, "y": 3})
    )
    assert (dict(quotas_df.collect()), others_weight) == (
        {"hot": 21, None: 15, "b": 10, "x": 1, "y": 1},
        0,
    )


def test_many_small_sources_keep_their_documents_and_scheduling_windows(spark):
    sizes = {"hot": 6600, None: 200, **{f"s{i}": 8 + i % 5 for i in range(1000)}}
    documents_df = make_sources_df(spark, sizes)
    for cap, max_documents in ((1, 17), (10, 168)):
        mixed_df = mix_sources(
            documents_df,
            *compute_capped_weights(documents_df, cap, block_size=1),
            block_size=1,
        )
        rows = sorted(
            mixed_df.filter("selected").collect(), key=lambda row: row["position"]
        )
        quotas = {source: min(size, max_documents) for source, size in sizes.items()}
        block_counts = Counter()
        assert Counter(row["source"] for row in rows) == quotas
        for slot, row in enumerate(rows):
            block = block_counts[row["source"]]
            share = Fraction(quotas[row["source"]], len(rows))
            assert (row["block"], row["target_weight"]) == (block, float(share))
            assert (
                block // share
                == row["release"]
                <= row["slot"]
                == slot
                < row["deadline"]
                == -((block + 1) // -share)
            )
            block_counts[row["source"]] += 1


def test_single_document_source_does_not_truncate_multi_period_mix(spark):
    source_col = (
        F.when(F.col("id") == 0, "stray").when(F.col("id") < 7001, "a").otherwise("hot")
    )
    documents_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), source_col.alias("source")
    )
    mixed_df = mix_sources(
        documents_df, *compute_capped_weights(documents_df, block_size=1), block_size=1
    )
    selected_counts = dict(
        mixed_df.filter("selected").groupBy("source").count().collect()
    )
    assert selected_counts == pytest.approx(
        {"stray": 1, "a": 7000, "hot": 10_000}, rel=0.001
    )


def test_converts_weights_to_integers():
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([1e12, 2e12, 4e12]) == [1, 2, 4]
    assert to_integer_weights([1, 1e-9]) == [4096, 1]
    assert to_integer_weights([999_999_999_989, 300_000_007]) == [
        999_999_999_989,
        300_000_007,
    ]
