"""Tests for versioned tables, warehouse branches and scratch storage."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import plan_of, rows_of
from tests.toy_shop import TOY_SHOP
from tillhouse.model.tables import FACT_SALES, STG_SALES, derived_table
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import Scratch, get_checkpoint_dir
from tillhouse.sources.warehouse import Warehouse

NUMBERS_SPEC = derived_table(
    "numbers", {"id": "bigint", "row_batch_id": "bigint"}, ("row_batch_id",)
)


def make_numbers_df(spark, start: int, end: int):
    return spark.range(start, end).withColumn("row_batch_id", F.floor(F.col("id") / 10))


@pytest.fixture
def table(spark, target):
    table = Warehouse(spark, f"{target}/odd [name]").table(NUMBERS_SPEC)
    table.append(make_numbers_df(spark, 0, 30))
    return table


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().filter(
        F.assert_true(F.col("id") < 25, "disk on fire").isNull()
    )
    for write in (table.append, table.overwrite):
        with pytest.raises(Exception, match="disk on fire"):
            write(failing_df)
    assert table.read().count() == 30


def test_read_is_isolated_from_later_writes(spark, table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("id < 5"))
    table.append(make_numbers_df(spark, 40, 42))
    assert (snapshot_df.count(), table.read().count()) == (30, 7)


def test_batch_filter_prunes_partitions(spark, table):
    table.append(make_numbers_df(spark, 15, 17))
    assert table.read([1]).count() == 12
    assert all("row_batch_id=1" in file for file in table.read([1]).inputFiles())
    assert "PartitionFilters: [isnotnull(row_batch_id" in plan_of(
        table.read().filter("row_batch_id = 1")
    )


def test_delete_batches_preserves_files_and_last_id(table):
    table.delete_batches([2, 9])
    assert table.batch_ids() == [0, 1]
    assert table.last_id() == 29
    (unused_dir,) = table.unused_folders()
    assert (
        unused_dir.endswith("row_batch_id=2")
        and Path(unused_dir.removeprefix("file:")).exists()
    )


def test_resolves_latest_version(table):
    for version in range(2, 20):
        table.replace_partitions([], None, turn=version)
        assert (table.version().number, table.note("turn")) == (version, version)


def test_version_file_cannot_be_overwritten(spark, target):
    folder = Folder(spark, target)
    folder.create_text("versions/1.json", "first ✓")
    with pytest.raises(FileExistsError):
        folder.create_text("versions/1.json", "second")
    assert folder.read_text("versions/1.json") == "first ✓"


def test_branch_is_zero_copy_and_isolated_from_source(spark, tables, target):
    source = Warehouse(spark, tables(**TOY_SHOP))
    source.table(NUMBERS_SPEC).append(make_numbers_df(spark, 0, 3))
    branch = source.branch(target)
    assert not list(Path(target).rglob("*.parquet"))

    branch.table(STG_SALES).delete_batches([1])
    branch.table(NUMBERS_SPEC).append(make_numbers_df(spark, 3, 4))
    source.table(NUMBERS_SPEC).reset()
    assert (source.read(STG_SALES).count(), branch.read(STG_SALES).count()) == (9, 2)
    assert rows_of(source.branch(target).read(NUMBERS_SPEC), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_copied_warehouse_reads_its_own_files(spark, table, target, tmp_path):
    copy_path = shutil.copytree(f"{target}/odd [name]", tmp_path / "copy")
    df = Warehouse(spark, str(copy_path)).read(NUMBERS_SPEC)
    assert df.count() == 30 and all("/copy/" in file for file in df.inputFiles())


def test_append_rejects_schema_mismatch(spark, table):
    table.spec = derived_table("numbers", {"id": "string", "row_batch_id": "bigint"})
    with pytest.raises(ValueError, match="other column types"):
        table.append(make_numbers_df(spark, 0, 1))
    table.overwrite(table.read())
    assert table.read().filter("id = '29'").count() == 1


def test_read_from_missing_warehouse_raises(spark, target):
    with pytest.raises(FileNotFoundError, match="fact_sales"):
        Warehouse(spark, target).read(FACT_SALES)


def test_scratch_removes_only_its_own_directory(spark):
    other_scratch_df = Scratch(spark).materialize(spark.range(3))
    with Scratch(spark) as scratch:
        scratch.materialize(spark.range(3))
        scratch_dir = Path(scratch.location.removeprefix("file:"))
        assert scratch_dir.exists() and scratch_dir.parent == Path(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scratch_dir.exists()
    assert other_scratch_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///checkpoints"}
    assert get_checkpoint_dir(mock_spark) == "hdfs:///checkpoints"
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
