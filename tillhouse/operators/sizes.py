"""DataFrame size estimates. Only :func:`summary_tasks` triggers a Spark job; the others use query plan statistics."""

from pyspark.sql import DataFrame

from tillhouse.session import get_shuffle_partitions

GROUPS_PER_TASK = 250_000


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source files of ``df``."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def is_small(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark sizes a join as the product of its sides, so the size of the files read counts as well.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        scanned_bytes(df) <= threshold
        or df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int = 64 * 1024) -> int:
    """Estimate a task count for ``df``, capped at the session's number of shuffle partitions.

    Use this where adaptive query execution cannot size the work: streaming state, cached partitions, and
    stages whose output is many times larger than their input. The default suits the last case.
    """
    return min(
        scanned_bytes(df) // bytes_per_task + 2, get_shuffle_partitions(df.sparkSession)
    )


def summary_tasks(
    table: DataFrame, groups_per_row: int = 1, row_count: int | None = None
) -> int | None:
    """Return a task count that bounds the groups per task when aggregating ``table``, or None if one task suffices.

    Spark sizes tasks by compressed bytes, but groups take many times that in memory. Counting a table reads no columns
    but still opens every file, so pass ``row_count`` when it is known.
    """
    group_count = (
        0 if is_small(table) else (row_count or table.count()) * groups_per_row
    )
    if group_count <= GROUPS_PER_TASK:
        return None
    return max(
        -(-group_count // GROUPS_PER_TASK),
        table.sparkSession.sparkContext.defaultParallelism,
    )
