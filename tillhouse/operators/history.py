"""Temporal operators: validity periods, as-of joins and sessionization.

A window partitioned by key would send all rows of a hot key to one task. Each operator here instead
windows over a key's distinct timestamps or time buckets, and joins the result back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_HOUR, add_seconds, time_bucket
from tillhouse.operators.skew import skew_join


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left join each row to the latest version of its key at or before the row's time.

    ``versions`` must be unique on key and time, and a null time sorts before all others. Times are
    expected to be coarse-grained, such as batches or days.
    """
    value_cols = [
        column for column in versions.columns if column not in (key, time_col)
    ]
    changes = versions.select(key, time_col, F.struct(*value_cols).alias("version"))
    time_points = changes.join(
        df.select(key, time_col).distinct(), [key, time_col], "full"
    ).filter(F.isnotnull(key))
    effective_version = F.last("version", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(time_col)
    )
    timeline = time_points.withColumn("version", effective_version)
    return skew_join(df, timeline, [key, time_col], "left").select(
        *df.columns, "version.*"
    )


def _detect_hourly_changes(
    observations: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each hour's first observation and later changes, numbered by ``step``, with the ``next_step`` time."""
    hour_window = Window.partitionBy(key, "hour").orderBy(time_col)
    return (
        observations.select(key, time_col, F.struct(*value_cols).alias("state"))
        .withColumn("hour", time_bucket(time_col, SECONDS_PER_HOUR))
        .withColumn(
            "unchanged", F.lag("state").over(hour_window).eqNullSafe(F.col("state"))
        )
        .filter(~F.col("unchanged"))
        .withColumns(
            {
                "step": F.row_number().over(hour_window),
                "next_step": F.lead(time_col).over(hour_window),
            }
        )
    )


def _compute_hourly_offsets(changes: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute each hour's step-to-version ``offset`` and ``next_opening``, the first version start after that hour.

    ``continued`` is 1 if the hour's first step repeats the previous state and so starts no new version.
    """
    key_window = Window.partitionBy(key).orderBy("hour")
    later_hours_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_stats = changes.groupBy(key, "hour").agg(
        F.count("*").alias("steps"),
        F.min_by("state", "step").alias("first_state"),
        F.max_by("state", "step").alias("last_state"),
        F.min(time_col).alias("first_step"),
        F.min("next_step").alias("second_step"),
    )
    continued = (
        F.lag("last_state")
        .over(key_window)
        .eqNullSafe(F.col("first_state"))
        .cast("int")
    )
    first_version_start = F.when(
        F.col("continued") == 1, F.col("second_step")
    ).otherwise(F.col("first_step"))
    return hourly_stats.withColumn("continued", continued).select(
        key,
        "hour",
        "continued",
        (
            F.sum(F.col("steps") - F.col("continued")).over(key_window) - F.col("steps")
        ).alias("offset"),
        F.min(first_version_start).over(later_hours_window).alias("next_opening"),
    )


def build_validity_periods(
    observations: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``value_cols`` from observations that are unique on key and time.

    An observation that differs from the previous one starts a new ``version`` at ``valid_from``. The
    version ends at ``valid_to``, when the next one starts.
    """
    changes = _detect_hourly_changes(observations, key, time_col, value_cols)
    versions = changes.join(
        _compute_hourly_offsets(changes, key, time_col), [key, "hour"]
    ).filter(F.col("step") > F.col("continued"))
    return versions.select(
        key,
        (F.col("offset") + F.col("step")).cast("int").alias("version"),
        "state.*",
        F.col(time_col).alias("valid_from"),
        F.coalesce("next_step", "next_opening").alias("valid_to"),
    )


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Replace each row's ``start_col`` and ``end_col`` with the start and end of its session.

    A session is a sequence of a key's intervals with gaps of at most ``gap_seconds``. Intervals that start
    in the same time bucket of that length always share a session, so only the buckets need to be sorted.
    """
    bucketed = intervals.withColumn("slot", time_bucket(start_col, gap_seconds))
    bucket_bounds = bucketed.groupBy(*keys, "slot").agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
    )
    key_window = Window.partitionBy(*keys).orderBy("slot")
    previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(
        F.col(start_col) <= add_seconds(previous_end, gap_seconds), F.lit(False)
    )
    sessions = (
        bucket_bounds.withColumn(start_col, F.when(~is_same_session, F.col(start_col)))
        .withColumn(start_col, F.max(start_col).over(key_window))
        .withColumn(end_col, F.max(end_col).over(Window.partitionBy(*keys, start_col)))
    )
    return skew_join(
        bucketed.drop(start_col, end_col), sessions, [*keys, "slot"]
    ).select(intervals.columns)
