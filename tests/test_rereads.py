"""Tests that loads avoid redundant table scans and still produce correct totals for edge-case rows."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tests.toy_shop import JAN_1, MINIMAL_SHOP
from tillhouse.model.tables import derived_table
from tillhouse.plans.loading import (
    dimensions,
    publish_products,
    resume_stopped_load,
    run_warehouse_load,
)
from tillhouse.sources.inserts import insert_if_absent
from tillhouse.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("nothing_is_small")

# Synthetic fact rows with duplicate and null ids, keys and quantities.
CORRUPT_FACTS = {
    "fact_sales": [
        {"id": 1, "row_key": "a", "units_sold": 2},
        {"id": 1, "row_key": "a", "units_sold": 2},
        {"id": 2, "row_key": None, "units_sold": -1},
        {"id": None, "row_key": None, "units_sold": None},
    ],
    "fact_inventory": [{"id": 5, "row_key": ""}, {"id": 5, "row_key": None}],
}
EXPECTED_CORRUPT_TOTALS = [
    ("fact_inventory", 1, 2, 1, 2, None),
    ("fact_sales", 1, 4, 2, 2, 3),
]


@pytest.fixture
def damaged(tables) -> str:
    staged = [
        (key, JAN_1, "r", 1, 1, 7, batch)
        for key, batch in [("a", 2), ("b", 2), (None, 2), ("b", 3), ("c", 3)]
    ]
    return tables(
        **MINIMAL_SHOP,
        **CORRUPT_FACTS,
        stg_sales=staged,
        stg_inventory=[(None, 1, 1, 4, 4)]
    )


@pytest.fixture
def findings(spark):
    """Return validation errors for staged row ids 1, 2, 2 and null, and an accumulator counting row evaluations."""
    evaluation_count = spark.sparkContext.accumulator(0)

    def make_error_row(ref_id: int | None) -> tuple:
        evaluation_count.add(1)
        return "sales", "units", ref_id, 1, "missing"

    schema = "ref_table string, ref_column string, ref_id bigint, ref_row_batch_id bigint, error string"
    return (
        spark.sparkContext.parallelize([1, 2, 2, None], 1)
        .map(make_error_row)
        .toDF(schema),
        evaluation_count,
    )


def test_resumed_load_does_not_run_separate_count_on_fact_tables(spark, damaged):
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
    ) as count_spy:
        totals_df = resume_stopped_load(spark, damaged)
    assert rows_of(totals_df) == [
        *EXPECTED_CORRUPT_TOTALS,
        ("fact_sales", 2, 1, 1, 1, 7),
        ("fact_sales", 3, 1, 1, 1, 7),
    ]
    assert not [
        path
        for call in count_spy.call_args_list
        for path in call.args[0].inputFiles()
        if "/fact_" in path
    ]


def test_control_totals_do_not_require_journal_entry(spark, tables):
    assert (
        rows_of(resume_stopped_load(spark, tables(**CORRUPT_FACTS)))
        == EXPECTED_CORRUPT_TOTALS
    )


def test_journal_row_counts_include_preexisting_rows(spark, damaged):
    assert rows_of(
        run_warehouse_load(spark, damaged), "row_batch_id", "table_rows"
    ) == [(2, 5), (3, 6), (4, 2)]


def test_insert_if_absent_evaluates_input_once_for_large_table(spark, target, findings):
    errors_df, evaluation_count = findings
    table = Warehouse(spark, target).table(
        derived_table("refused", {"ref_id": "bigint"})
    )
    table.append(spark.createDataFrame([(1,), (None,)], "ref_id bigint"))
    assert rows_of(insert_if_absent(table, errors_df, "ref_id")) == [
        (None,),
        (2,),
        (2,),
    ]
    assert evaluation_count.value == 4


def test_assigning_product_ids_does_not_rescan_dimension(spark, tables):
    location = tables(
        **MINIMAL_SHOP,
        stg_product=[(key, "Kite", "Outdoor", 1, 2) for key in ("1", "7", None)]
    )
    with patch.object(
        dimensions, "assign_ids", side_effect=dimensions.assign_ids
    ) as assign_ids_spy:
        assert rows_of(publish_products(spark, location), "row_key", "id") == [
            ("1", 1),
            ("7", 2),
        ]
    assert not [
        path
        for path in assign_ids_spy.call_args.args[0].inputFiles()
        if "/dim_product" in path
    ]
