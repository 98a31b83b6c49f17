"""A warehouse is a directory of tables: plain ``NAME.parquet`` files or versioned tables written by jobs."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.tables import FEED_LINES, WAREHOUSE_TABLES, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import Table
from tillhouse.sources.versions import get_latest_version, save_version

_SPECS_BY_NAME = {spec.name: spec for spec in (*WAREHOUSE_TABLES, FEED_LINES)}


class Warehouse:
    """A collection of tables at one location. All state is stored in files, so any process can open it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    def table(self, spec: TableSpec) -> Table:
        """Return a handle for reading and writing a table, which does not have to exist yet."""
        return Table(self.spark, self._folder, spec)

    def read(
        self, spec: TableSpec, batch_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table with its declared schema, optionally filtered to the given batches."""
        return self.table(spec).read(batch_ids)

    def batch_ids(self, *specs: TableSpec) -> list[int]:
        """Return the distinct batch ids across the given tables, in ascending order."""
        ids_per_table = run_concurrently(
            self.spark, *(self.table(spec).batch_ids for spec in specs)
        )
        return sorted(set().union(*ids_per_table))

    def branch(self, location: str) -> "Warehouse":
        """Create a branch (shallow clone) that can be modified without affecting this warehouse.

        No data is copied: the branch references the same files. Tables already in the branch are left unchanged.
        """
        branch = Warehouse(self.spark, location)
        missing = self._table_names() - branch._table_names()
        run_concurrently(
            self.spark, *(partial(self._share, name, branch) for name in missing)
        )
        return branch

    def _table_names(self) -> set[str]:
        entries = self._folder.names()
        unversioned = {name for name in _SPECS_BY_NAME if f"{name}.parquet" in entries}
        return unversioned | {
            entry for entry in entries if not entry.endswith(".parquet")
        }

    def _share(self, name: str, branch: "Warehouse") -> None:
        version = (
            self.table(_SPECS_BY_NAME[name]).version()
            if name in _SPECS_BY_NAME
            else get_latest_version(self._folder, name)
        )
        if version:
            save_version(branch._folder, name, version._replace(number=1))


def open_target(spark: SparkSession, location: str, target: str | None) -> Warehouse:
    """Open the warehouse that a job writes to.

    Set ``target`` to ``location`` to write in place, or to another directory to write to a branch.
    Without a target, the job is a dry run on a new branch in the scratch space.
    """
    return Warehouse(spark, location).branch(target or Scratch(spark).location)
