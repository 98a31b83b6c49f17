"""Tests that the code paths for large and skewed inputs match the standard results with more balanced partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import plan_of, rows_of, settings
from tillhouse.operators import bloom
from tillhouse.operators.merge import last_per_key, filter_new_rows, update
from tillhouse.operators.numbering import assign_ids, running_totals
from tillhouse.operators.skew import HotKeyDetector, skew_join, with_group_aggregates

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark, nothing_is_small):
    """DataFrame where a third of the rows have key 7, a sixth have a null key, and the rest span many keys."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def max_partition_rows(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_only_hot_keys_are_split(skewed):
    detector = HotKeyDetector(skewed, "id", "key")
    assert len(detector.slices("key")) == 2
    assert detector.slices("id") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_rows = [(key, "one") for key in range(500)] + [(7, "two"), (None, "none")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, value string")
    joined_df = skew_join(skewed, lookup_df, "key", how)
    assert "salt" in plan_of(joined_df)
    assert rows_of(joined_df) == rows_of(skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).select(F.col("id").alias("key"))
    assert max_partition_rows(skewed.join(lookup_df, "key", "left")) > NUM_ROWS / 3
    assert (
        max_partition_rows(skew_join(skewed, lookup_df, "key", "left")) < NUM_ROWS / 4
    )


def test_small_table_is_broadcast_without_salting(spark):
    plan = plan_of(skew_join(spark.range(10**12), spark.range(10), "id"))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_group_aggregates_bypass_window_for_hot_keys(skewed):
    aggregated_df = with_group_aggregates(skewed, "key", {"first": F.min("id")})
    assert rows_of(aggregated_df) == rows_of(
        skewed.withColumn("first", F.min("id").over(Window.partitionBy("key")))
    )
    assert max_partition_rows(aggregated_df.filter("first >= 0")) < NUM_ROWS / 8


def test_assigned_ids_are_contiguous_and_independent_of_partitioning(spark, skewed):
    keys_df = skewed.select(F.concat(F.lit("key-"), "id").alias("row_key"))
    numbered_df, last_id = assign_ids(keys_df, "row_key", 100)
    id_rows = rows_of(numbered_df, "id", "row_key")
    assert last_id == 100 + NUM_ROWS
    assert [row_id for row_id, _ in id_rows] == list(range(101, last_id + 1))
    assert max_partition_rows(numbered_df.filter("id > 0")) < NUM_ROWS / 3
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            rows_of(
                assign_ids(keys_df.repartition(5), "row_key", 100)[0], "id", "row_key"
            )
            == id_rows
        )


def test_running_totals_match_global_window(skewed):
    order_by = [F.desc("key"), "id"]
    cumulative_df, totals = running_totals(skewed, order_by, {"so_far": F.col("id")})
    assert totals == {"so_far": sum(range(NUM_ROWS))}
    assert rows_of(cumulative_df) == rows_of(
        skewed.withColumn("so_far", F.sum("id").over(Window.orderBy(*order_by)))
    )


def test_last_per_key_uses_partial_aggregation_before_shuffle(skewed):
    latest_df = last_per_key(skewed, "key", ["id"])
    assert "partial_max_by" in plan_of(latest_df)
    assert rows_of(latest_df) == rows_of(skewed.groupBy("key").agg(F.max("id")))


def test_update_sets_null_values_and_skips_null_keys(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, value string"
    )
    updates_df = spark.createDataFrame(
        [(1, None), (None, "x"), (3, "y")], target_df.schema
    )
    assert rows_of(update(target_df, updates_df, "key")) == [
        (None, "c"),
        (1, None),
        (2, "b"),
    ]


class TestNarrowingHistory:
    @pytest.fixture
    def sides(self, spark):
        return spark.range(50_000), spark.range(49_000, 51_000)

    def test_small_batch_keeps_only_exact_matches(self, sides):
        assert bloom.bloom_prefilter(*sides, ["id"]).count() == 1000

    def test_larger_batch_keeps_all_matches_with_few_false_positives(
        self, sides, nothing_is_small, monkeypatch
    ):
        history_df, incoming_df = sides
        monkeypatch.setattr(bloom, "MAX_BROADCAST_HASHES", 1999)
        filtered_df = bloom.bloom_prefilter(history_df, incoming_df, ["id"])
        assert filtered_df.filter("id >= 49000").count() == 1000
        assert 1000 < filtered_df.count() < 1000 + 0.02 * 49_000
        assert rows_of(filter_new_rows(incoming_df, history_df, "id")) == [
            (i,) for i in range(50_000, 51_000)
        ]

    def test_batch_above_key_limit_is_not_broadcast(
        self, sides, nothing_is_small, monkeypatch
    ):
        history_df, incoming_df = sides
        monkeypatch.setattr(bloom, "MAX_BROADCAST_KEYS", 1999)
        new_rows_df = filter_new_rows(incoming_df, history_df, "id")
        assert "Broadcast" not in plan_of(new_rows_df)
        assert new_rows_df.count() == 1000
