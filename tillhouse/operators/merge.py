"""Merge operations, implemented as aggregations and joins because Parquet has no row-level updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.bloom import bloom_prefilter
from tillhouse.operators.frames import column_list
from tillhouse.operators.sizes import is_small
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import Scratch


def _deduplicate_by_key(
    df: DataFrame,
    keys: list[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")


def first_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order``. Aggregating shuffles one row per key and task, even for hot keys."""
    return _deduplicate_by_key(df, column_list(key), order, F.min_by)


def last_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order``; see :func:`first_per_key`."""
    return _deduplicate_by_key(df, column_list(key), order, F.max_by)


def filter_new_rows(
    df: DataFrame,
    existing: DataFrame,
    key: str | Sequence[str],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, which may be far larger. Null keys never match.

    Unless ``existing`` is small, this scans ``df`` up to four times. If ``df`` is filtered from a larger
    table, pass ``scratch`` to materialize it so that the filter runs only once.
    """
    keys = column_list(key)
    existing_keys = existing.select(keys)
    if not is_small(existing_keys):
        df = scratch.materialize(df) if scratch else df
        existing_keys = bloom_prefilter(existing_keys, df, keys).distinct()
    return skew_join(df, existing_keys, keys, "left_anti")


def update(df: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Update matching rows of ``df`` with the columns of ``changes``, which must have at most one row per key."""
    keys = column_list(key)
    update_cols = [column for column in changes.columns if column not in keys]
    joined = skew_join(
        df, changes.select(*keys, F.struct(*update_cols).alias("change")), keys, "left"
    )
    change = F.col("change")
    new_values = {
        column: F.when(change.isNotNull(), change[column]).otherwise(F.col(column))
        for column in update_cols
    }
    return joined.withColumns(new_values).select(df.columns)


def upsert(df: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace matching rows of ``df`` with ``changes`` and insert the rest. Both must be unique on the key."""
    keys = column_list(key)
    return df.join(changes, keys, "left_anti").unionByName(changes)
