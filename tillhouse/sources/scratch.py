"""Intermediate results, kept as Parquet in the folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor. It also has a true size and prunable columns, so the plans
that read it get better join strategies than plans over a cached or checkpointed DataFrame.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when an action finishes instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


class Scratch:
    """A temporary directory for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        self.location = self._folder.location

    def materialize(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage. ``partition_by`` enables partition pruning."""
        location = f"{self.location}/{uuid4().hex}"
        with _eager_shuffle_cleanup(df.sparkSession):
            df.write.parquet(location, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` without cleaning up its files, so the caller can read the result later."""
    return Scratch(df.sparkSession).materialize(df)
