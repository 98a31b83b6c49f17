"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import rows_of
from tests.toy_shop import MINIMAL_SHOP, TOY_SHOP
from tillhouse.cli import main
from tillhouse.jobs import JOBS
from tillhouse.model.tables import DIM_STORE, STG_SALES, WAREHOUSE_TABLES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import partition_by_key_hash


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_modifies_warehouse_only_with_in_place_flag(spark, tables, capsys):
    location = tables(**TOY_SHOP)
    for flags, expected_count in (([], 0), (["--in-place"], 3)):
        main(["publish_stores", location, *flags])
        assert "Akureyri" in capsys.readouterr().out
        assert Warehouse(spark, location).read(DIM_STORE).count() == expected_count


def test_writes_result_as_csv(spark, tables, target):
    main(
        [
            "orphan_product_keys",
            tables(**TOY_SHOP),
            "--output",
            target,
            "--format",
            "csv",
        ]
    )
    assert ("99", None) in rows_of(
        spark.read.csv(target, header=True), "product_key", "arrives_in_batch"
    )


def test_create_tables_creates_ten_empty_tables(spark, target):
    main(["create_tables", target])
    assert [
        Warehouse(spark, target).read(spec).count() for spec in WAREHOUSE_TABLES
    ] == [0] * 10


def test_unused_folders_lists_only_the_purged_partition(spark, tables, capsys):
    warehouse = Warehouse(spark, tables(**TOY_SHOP | MINIMAL_SHOP))
    for spec in (STG_SALES, partition_by_key_hash(DIM_STORE)):
        warehouse.table(spec).overwrite(warehouse.read(spec))
    warehouse.table(STG_SALES).delete_batches([1])
    main(["unused_folders", warehouse.location])
    (folder,) = capsys.readouterr().out.split()
    assert folder.startswith(
        f"{warehouse.location}/stg_sales/data/"
    ) and folder.endswith("/row_batch_id=1")
