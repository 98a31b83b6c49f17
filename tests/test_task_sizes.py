"""Check that high-cardinality aggregations bound the number of groups per task without changing the result."""

from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    to_sorted_tuples,
    read_tables,
    settings,
    write_tables,
)
from tillhouse.operators import sizes
from tillhouse.plans import baskets, legacy, loading, sales
from tillhouse.plans.star import StarSchema
from tillhouse.sources.table import Table

GROUPS_PER_TASK = 1500


@pytest.fixture(scope="module")
def lopsided(chain, tmp_path_factory) -> str:
    """Write skewed data: every second sale has a null row key and the same date, receipt, store and product."""
    tables = read_tables(chain)
    for row in tables["fact_sales"][::2]:
        row.update(
            row_key=None, date_key=20200101, receipt="hot", store_id=7, product_id=1
        )
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture(autouse=True)
def many_sales(spark, monkeypatch):
    """Lower the size thresholds so that sales count as large while stores and the calendar can still be broadcast."""
    monkeypatch.setattr(sizes, "GROUPS_PER_TASK", GROUPS_PER_TASK, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        yield


def operators(plan) -> Iterator:
    """Yield every node of an executed physical plan, including those inside adaptive query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from operators(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from operators(plan.plan())
    for i in range(plan.children().size()):
        yield from operators(plan.children().apply(i))


def get_shuffle_stats(df) -> list[tuple[int, int]]:
    """Return the records written and the partition count for each shuffle of an already collected DataFrame."""
    plan = df._jdf.queryExecution().executedPlan()
    exchanges = [node for node in operators(plan) if node.nodeName() == "Exchange"]
    return [
        (node.metrics().apply("shuffleRecordsWritten").value(), node.numPartitions())
        for node in exchanges
    ]


def assert_bounded_tasks(df) -> None:
    assert (
        0
        < max(num_rows / num_tasks for num_rows, num_tasks in get_shuffle_stats(df))
        <= GROUPS_PER_TASK
    )


def test_monthly_report_has_bounded_task_size(spark, lopsided):
    with patch.object(
        Table, "overwrite", autospec=True, side_effect=Table.overwrite
    ) as mock_overwrite:
        assert_matches_sql(spark, loading.load_and_report_turnover, lopsided)
    report_df = mock_overwrite.call_args.args[1]
    report_df.collect()
    assert_bounded_tasks(report_df)


def test_sales_are_shuffled_once_for_all_four_grains(spark, lopsided):
    report_df = assert_matches_sql(spark, sales.sales_by_period, lopsided)
    sales_count = spark.read.parquet(f"{lopsided}/fact_sales.parquet").count()
    assert (
        sum(num_rows for num_rows, _ in get_shuffle_stats(report_df))
        < 0.6 * sales_count
    )
    assert_bounded_tasks(report_df)


def test_legacy_daily_report_has_bounded_task_size(spark, lopsided):
    assert_bounded_tasks(
        assert_matches_sql(spark, legacy.turnover_and_costs_literal, lopsided)
    )


def test_daily_report_is_globally_sorted_with_bounded_task_size(spark, lopsided):
    report_df = assert_matches_sql(spark, sales.turnover_and_costs, lopsided)
    assert_bounded_tasks(report_df)
    sort_keys = [tuple(row)[:6] for row in report_df.collect()]
    assert sort_keys == to_sorted_tuples(sort_keys)


def test_daily_report_has_bounded_task_size_without_broadcast_joins(spark, lopsided):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = assert_matches_sql(spark, sales.turnover_and_costs, lopsided)
        sort_keys = [tuple(row)[:6] for row in report_df.collect()]
    assert_bounded_tasks(report_df)
    assert sort_keys == to_sorted_tuples(sort_keys)


def test_skewed_join_key_is_spread_across_partitions(spark, lopsided):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        star = StarSchema(spark, lopsided)
        joined_df = star.attach_in_tasks(
            star.sales, sizes.summary_tasks(star.sales), "product_name"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes)
        == star.attach_to_totals(star.sales, "product_name").count()
    )
    assert max(partition_sizes) < 3 * GROUPS_PER_TASK


def test_basket_totals_have_bounded_task_size(spark, lopsided):
    assert_bounded_tasks(assert_matches_sql(spark, baskets.basket_totals, lopsided))


def test_control_totals_count_distinct_ids_and_keys_with_bounded_task_size(
    spark, lopsided
):
    assert_bounded_tasks(
        assert_matches_sql(spark, loading.resume_stopped_load, lopsided)
    )
