"""A versioned Parquet table with atomic commits.

With plain Parquet, a failed overwrite loses data and a partial append is visible to readers. Each
write therefore goes to a new directory. Once it completes, a small version file is committed that
lists the directories making up the table::

    fact_sales/data/write=<random>/row_batch_id=111/part-*.parquet
    fact_sales/versions/0000000002.json

Data files are immutable and never deleted, so a DataFrame keeps reading the snapshot it was created from.
Concurrent writers are not supported.
"""

import hashlib
from collections import defaultdict
from collections.abc import Collection
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.tables import Field, TableSpec
from tillhouse.operators.frames import distinct_values, scalar, union_all
from tillhouse.sources.filesystem import Folder, escape_glob
from tillhouse.sources.versions import (
    Part,
    TableVersion,
    get_latest_version,
    save_version,
)

# Spark's directory name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A warehouse table. A "partition" here is a single value of its last ``partition_by`` column."""

    def __init__(self, spark: SparkSession, warehouse: Folder, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._warehouse = warehouse

    def version(self) -> TableVersion | None:
        """Return the current version, falling back to a plain ``NAME.parquet`` if there are no commits."""
        latest = get_latest_version(self._warehouse, self.spec.name)
        filename = f"{self.spec.name}.parquet"
        if latest is None and self._warehouse.has(filename):
            return TableVersion(
                0, self.spec.ddl, [Part(f"{self._warehouse.location}/{filename}")], {}
            )
        return latest

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the current or an earlier version."""
        return self._current().notes.get(name, default)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table with its declared schema, optionally filtered to the given partitions."""
        version = self._current(must_exist=True)
        if partitions is None:
            return self._scan(version.parts, version.ddl)
        return self._scan(version.holding(partitions), version.ddl).filter(
            self._partition().isin(list(partitions))
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_columns = ", ".join(
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in self.spec.fields
        )
        return self.spark.sql(f"SELECT {null_columns} FROM range(0) WHERE false")

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions as strings."""
        version = self._current(must_exist=True)
        values = {part.partition for part in version.parts if part.root}
        if unpartitioned := version.mixed_parts:
            values.update(
                map(
                    str,
                    distinct_values(
                        self._scan(unpartitioned, version.ddl), self._partition()
                    ),
                )
            )
        return values

    def partitions_of(self, df: DataFrame) -> list:
        """Return the partitions of this table that the rows in ``df`` map to."""
        return distinct_values(df, self._partition())

    def batch_ids(self) -> list[int]:
        """Return the batch ids in ascending order. The table must be partitioned by batch."""
        return sorted(map(int, self.partitions()))

    def fingerprint(self, partitions: Collection) -> str:
        """Return a hash that is stable until any of the given partitions is written to."""
        paths = sorted(part.path for part in self._current().holding(partitions))
        return hashlib.sha256("\n".join(paths).encode()).hexdigest()

    def last_id(self) -> int:
        """Return the highest assigned id, or 0. Once stored in metadata it survives deletes, so ids are never reused."""
        stored_id = self.note("last_id")
        if stored_id is not None:
            return stored_id
        return (scalar(self.read(), F.max("id")) or 0) if self._current().parts else 0

    def reset(self) -> None:
        """Reset to an empty table with the declared schema and no metadata."""
        self._commit(self._current()._replace(notes={}), [], [], {})

    def append(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Append ``df`` and return the new rows as stored."""
        version = self._current()
        new_parts = self._write(df)
        self._commit(version, version.parts, new_parts, notes)
        return self._scan(new_parts, self.spec.ddl)

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        """Replace all rows. ``df`` may be derived from this table."""
        self._commit(self._current(), [], self._write(df), notes)

    def replace_partitions(
        self, partitions: Collection, df: DataFrame | None, **notes: Any
    ) -> None:
        """Drop the given partitions and append ``df``, without rewriting other partitions.

        An unpartitioned file is rewritten into partitions on the first call.
        """
        version = self._current()
        replaced = set(version.holding(partitions))
        retained = [part for part in version.parts if part not in replaced]
        to_write = [] if df is None else [df.select(self.spec.columns)]
        if unpartitioned := version.mixed_parts:
            to_write.append(
                self._scan(unpartitioned, version.ddl).filter(
                    ~self._partition().isin(list(partitions))
                )
            )
        new_parts = self._write(union_all(to_write)) if to_write else []
        self._commit(version, retained, new_parts, notes)

    def delete_batches(self, batch_ids: Collection[int]) -> None:
        """Delete all rows of the given batches. Unknown batch ids are ignored."""
        existing_ids = set(self.batch_ids())
        if existing_ids.isdisjoint(batch_ids):
            return
        if existing_ids.issubset(batch_ids):
            self._commit(self._current(), [], [], {"last_id": self.last_id()})
        else:
            self.replace_partitions(batch_ids, None, last_id=self.last_id())

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for use by a retention policy."""
        # A streaming job may have bucketed the table; a referenced bucket keeps its parent write directory in use.
        referenced = {
            path
            for part in self._current().parts
            for path in (part.path, part.path.rpartition("/")[0])
        }
        write_dirs = self._warehouse.names(f"{self.spec.name}/data")
        return [
            part.path
            for write_dir in write_dirs
            for part in self._parts_of(write_dir)
            if part.path not in referenced
        ]

    def _current(self, must_exist: bool = False) -> TableVersion:
        version = self.version()
        if version is None and must_exist and not self.spec.starts_empty:
            raise FileNotFoundError(
                f"no table {self.spec.name} in {self._warehouse.location}"
            )
        return version or TableVersion(0, self.spec.ddl, [], {})

    def _partition(self) -> Column:
        if self.spec.buckets:
            return F.pmod(F.xxhash64("row_key"), F.lit(self.spec.buckets))
        return F.col(self.spec.partition_by[-1])

    def _folder_columns(self) -> tuple[str, ...]:
        return ("bucket",) if self.spec.buckets else self.spec.partition_by

    def _declared(self, df: DataFrame) -> DataFrame:
        def field_expr(field: Field) -> str:
            # Spark reads an empty-string partition value back as null, which is invalid for a required column.
            needs_coalesce = (
                field.required
                and field.type == "string"
                and field.name in self.spec.partition_by
            )
            return f"coalesce({field.name}, '')" if needs_coalesce else field.name

        return df.selectExpr(
            [
                f"CAST({field_expr(field)} AS {field.type}) AS {field.name}"
                for field in self.spec.fields
            ]
        )

    def _scan(self, parts: list[Part], ddl: str) -> DataFrame:
        if not parts:
            return self.no_rows()
        paths_by_root = defaultdict(list)
        for part in parts:
            paths_by_root[part.root].append(escape_glob(part.path))
        return union_all(
            self._declared(
                self.spark.read.load(
                    paths, "parquet", ddl, **({"basePath": root} if root else {})
                )
            )
            for root, paths in paths_by_root.items()
        )

    def _write(self, df: DataFrame) -> list[Part]:
        write_dir = f"write=w{uuid4().hex}"
        df = self._declared(df)
        partition_cols = self._folder_columns()
        if partition_cols:
            # Rebalance to coalesce small partitions into few files and split skewed ones across tasks.
            df = df.withColumn(partition_cols[-1], self._partition()).hint(
                "rebalance", *partition_cols
            )
        df.write.partitionBy(*partition_cols).parquet(
            f"{self._warehouse.location}/{self.spec.name}/data/{write_dir}"
        )
        return self._parts_of(write_dir)

    def _parts_of(self, write_dir: str) -> list[Part]:
        data_dir = f"{self.spec.name}/data"
        root = f"{self._warehouse.location}/{data_dir}"
        if not self._folder_columns():
            return [Part(f"{root}/{write_dir}")]
        subdirs = [write_dir]
        for column in self._folder_columns():
            subdirs = [
                f"{subdir}/{name}"
                for subdir in subdirs
                for name in self._warehouse.names(f"{data_dir}/{subdir}")
                if name.startswith(f"{column}=")
            ]
        values = [
            unquote(subdir.rpartition("=")[2]).replace(_NULL_PARTITION, "")
            for subdir in subdirs
        ]
        return [
            Part(f"{root}/{subdir}", root, value)
            for subdir, value in zip(subdirs, values)
        ]

    def _commit(
        self,
        previous: TableVersion,
        retained: list[Part],
        new_parts: list[Part],
        notes: dict[str, Any],
    ) -> None:
        ddl = previous.ddl if retained else self.spec.ddl
        if new_parts and ddl != self.spec.ddl:
            raise ValueError(
                f"{self.spec.name} is stored with other column types; only an overwrite can change them"
            )
        version = TableVersion(
            previous.number + 1, ddl, retained + new_parts, {**previous.notes, **notes}
        )
        save_version(self._warehouse, self.spec.name, version)
