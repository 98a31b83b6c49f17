"""Tests that compare the single-pass load with a sequential, row-by-row Python reference implementation."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import generate_edge_case_rows
from tests.support import to_sorted_tuples, read_tables, rows_of, write_tables
from tests.toy_shop import JAN_1, MINIMAL_SHOP, TOY_SHOP
from tillhouse.model.entities import ENTITIES, FACTS, SALES
from tillhouse.model.tables import (
    DIM_PRODUCT,
    DIM_STORE,
    ERROR_LOG,
    FACT_SALES,
    STAGING_TABLES,
)
from tillhouse.plans.loading import load_delivered_feeds, run_warehouse_load
from tillhouse.plans.loading.clock import DRY_RUN_TIME
from tillhouse.plans.loading.load import LoadRun
from tillhouse.plans.loading.staging import stage_batch
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse


def resolve_business_key(keys: set[str], numeric_key: int | None) -> str | None:
    """Return the business key that parses to ``numeric_key``, or None unless exactly one matches."""
    matches = [
        key
        for key in keys
        if re.fullmatch(" *[+-]?[0-9]+ *", key) and int(key) == numeric_key
    ]
    return matches[0] if len(matches) == 1 else None


def run_reference_load(
    tables: dict[str, list[dict]],
) -> tuple[Counter, list[tuple], list[tuple]]:
    """Return the outcome counts, the inserted facts with their dimension business keys, and the rejected rows."""
    published_keys = {
        entity.name: {row["row_key"] for row in tables[entity.table.name]} - {None}
        for entity in ENTITIES
    }
    date_counts = Counter(row["date"] for row in tables["dim_calendar"])
    staged_rows = [
        (entity, row) for entity in ENTITIES for row in tables[entity.staging.name]
    ]
    outcomes, facts, rejected = Counter(), [], []
    for entity, row in sorted(staged_rows, key=lambda item: item[1]["row_batch_id"]):
        dimension_keys = [
            resolve_business_key(published_keys[name], row.get(f"{name}_key"))
            for name in ("store", "product")
        ]
        has_valid_date = entity is not SALES or date_counts[row["sale_date"]] == 1
        is_valid = (
            (has_valid_date and None not in (*row.values(), *dimension_keys))
            if entity in FACTS
            else row["row_key"] is not None
        )
        outcome = (
            "matched"
            if row["row_key"] in published_keys[entity.name]
            else "inserted" if is_valid else "rejected"
        )
        outcomes[entity.name, row["row_batch_id"], outcome] += 1
        if outcome == "rejected":
            rejected.append((entity.name, row["id"]))
        if outcome == "inserted":
            published_keys[entity.name].add(row["row_key"])
            if entity in FACTS:
                facts.append(
                    (
                        entity.name,
                        row["row_key"],
                        row["row_batch_id"],
                        row[entity.quantity],
                        *dimension_keys,
                    )
                )
    return outcomes, facts, rejected


def assert_fully_loaded(warehouse: Warehouse, tables: dict[str, list[dict]]) -> None:
    _, expected_facts, expected_rejected = run_reference_load(tables)
    store_keys, product_keys = (
        dict(rows_of(warehouse.read(spec), "id", "row_key"))
        for spec in (DIM_STORE, DIM_PRODUCT)
    )
    facts, rejected = [], []
    for entity in ENTITIES:
        max_id = max(row["id"] for row in tables[entity.table.name])
        inserted_rows = warehouse.read(entity.table).filter(f"id > {max_id}").collect()
        assert sorted(row.id - max_id for row in inserted_rows) == list(
            range(1, len(inserted_rows) + 1)
        )
        rejected += [
            (entity.name, row.id) for row in warehouse.read(entity.quarantine).collect()
        ]
        for row in inserted_rows if entity in FACTS else []:
            dimension_keys = store_keys[row.store_id], product_keys[row.product_id]
            facts.append(
                (
                    entity.name,
                    row.row_key,
                    row.row_batch_id,
                    row[entity.quantity],
                    *dimension_keys,
                )
            )
    assert to_sorted_tuples(facts) == to_sorted_tuples(expected_facts)
    assert sorted(rejected) == sorted(expected_rejected)
    assert warehouse.batch_ids(*STAGING_TABLES) == []


@pytest.fixture(scope="module")
def waiting(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("waiting"), **generate_edge_case_rows(seed=2)
    )


@pytest.fixture(scope="module")
def uninterrupted(spark, waiting, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("loaded"))
    return run_warehouse_load(spark, waiting, target=target).collect(), Warehouse(
        spark, target
    )


def test_single_pass_load_matches_sequential_reference(waiting, uninterrupted):
    journal, warehouse = uninterrupted
    tables = read_tables(waiting)
    outcomes = ("inserted", "matched", "rejected")
    outcome_counts = Counter(
        {
            (row.entity, row.row_batch_id, outcome): row[outcome]
            for row in journal
            for outcome in outcomes
        }
    )
    assert outcome_counts == run_reference_load(tables)[0]
    assert_fully_loaded(warehouse, tables)


def test_sales_resolve_product_keys_as_of_their_batch(spark, tables, target):
    location = tables(
        **MINIMAL_SHOP,
        stg_product=[
            ("7", "Kite", "Outdoor", 1, 2, 2),
            ("07", "Kite", "Outdoor", 1, 2, 4),
        ],
        stg_sales=[
            (f"s{batch_id}", JAN_1, "a", 1, 7, 1, batch_id) for batch_id in range(1, 6)
        ],
    )
    run_warehouse_load(spark, location, batch_ids=[1, 2, 3, 4], target=target)
    warehouse = Warehouse(spark, target)
    assert rows_of(warehouse.read(FACT_SALES), "row_key") == [("s2",), ("s3",)]
    assert rows_of(warehouse.read(ERROR_LOG), "ref_row_batch_id") == [(1,)]
    assert warehouse.batch_ids(*STAGING_TABLES) == [5]


def test_loads_raw_feed_lines_end_to_end(spark, tables, target):
    lines = [
        ("product", "7|Kite|Outdoor|1.00|2.495"),
        ("store", "01|North|Vik|Mall"),
        ("sales", "s1|2029-05-06|a|1|007|3"),
        ("sales", "s2|2029-05-06|a|1|8|3"),
        ("sales", "s3|2029-05-32|a|1|7|3"),
        ("inventory", "i1|1|7|-2"),
    ]
    location = tables(
        feed_lines=[
            (line_id, entity, 9, line) for line_id, (entity, line) in enumerate(lines)
        ]
    )
    assert rows_of(load_delivered_feeds(spark, location, target=target)) == [
        ("inventory", 9, 1, 1, 0, 0, 1),
        ("product", 9, 1, 1, 0, 0, 1),
        ("sales", 9, 2, 1, 0, 1, 1),
        ("store", 9, 1, 1, 0, 0, 1),
    ]
    published_df = Warehouse(spark, target).read(FACT_SALES).drop("row_created")
    assert rows_of(published_df) == [(1, "s1", 20290506, "a", 1, 1, 3, 9)]
    assert load_delivered_feeds(spark, location, target=target).isEmpty()


def test_purge_keeps_unpublished_rows_staged_during_load(spark, tables):
    warehouse = Warehouse(spark, tables(**TOY_SHOP))
    with Scratch(spark) as scratch:
        load_run = LoadRun(warehouse, [1, 2], DRY_RUN_TIME, scratch)
        late_arriving_df = (
            warehouse.read(SALES.staging)
            .filter("id = 1")
            .withColumn("row_key", F.lit("straggler"))
        )
        stage_batch(warehouse, SALES, late_arriving_df, 2, DRY_RUN_TIME)
        load_run.purge()
    assert [warehouse.read(spec).count() for spec in STAGING_TABLES] == [0, 0, 10, 0]
