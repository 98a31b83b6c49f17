"""Skew-aware joins, aggregations and windows that stay balanced when one key has a large share of the rows.

Each detects hot keys first and adds no further cost if there are none. Adaptive query execution alone
is not enough: it cannot split a window, or a join where one side is an aggregate on the join key.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import column_list, literal_array, scalar_aggregate
from tillhouse.operators.sizes import is_small
from tillhouse.session import get_shuffle_partitions

SALT_COLUMN = "salt"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SLICES_PER_TASK = 2
_FINE_SLICES_PER_TASK = 16


class HotKeyDetector:
    """Lazily detect the key values that would overload a task, for several keys in a single pass.

    A value is hot above half of the average rows per task, so there are at most two per shuffle partition,
    regardless of the size of ``df``. Frequencies come from a sample, which affects only the query plan and
    never the result. Build the detector on a scan and pass it downstream, so that sampling runs no joins.
    If set, ``tasks`` overrides the shuffle partition count, here and in any :func:`skew_join` using this detector.
    ``fine`` lowers the threshold to a sixteenth of the average, for tasks that hold their rows in memory.
    """

    def __init__(
        self,
        df: DataFrame,
        *keys: str | Sequence[str],
        tasks: int | None = None,
        fine: bool = False,
    ):
        self._rows = df
        self._keys = [column_list(key) for key in keys]
        self.tasks = tasks
        self._slices_per_task = _FINE_SLICES_PER_TASK if fine else _SLICES_PER_TASK

    def slices(self, key: str | Sequence[str]) -> dict[int, int]:
        """Map the hash of each hot value of ``key`` to the number of salt buckets it needs."""
        key_index = self._keys.index(column_list(key))
        return {
            key_hash: salt_count
            for index, key_hash, salt_count in self._found
            if index == key_index
        }

    def hottest(self, key: str | Sequence[str]) -> list[int]:
        """Return the hashes of hot values that would fill half a shuffle partition, regardless of salt granularity."""
        threshold = self._slice_count / (
            _SLICES_PER_TASK * get_shuffle_partitions(self._rows.sparkSession)
        )
        return [
            key_hash
            for key_hash, salt_count in self.slices(key).items()
            if salt_count > threshold
        ]

    @cached_property
    def _slice_count(self) -> int:
        return self._slices_per_task * (
            self.tasks or get_shuffle_partitions(self._rows.sparkSession)
        )

    @cached_property
    def _found(self) -> list:
        if self._rows.isStreaming or is_small(self._rows):
            return []
        hashes = self._rows.select(
            F.array(*(F.xxhash64(*key) for key in self._keys)).alias("hashes")
        )
        sampled = hashes.sample(fraction=_SAMPLE_FRACTION, seed=0)
        exploded = sampled.select(F.posexplode("hashes").alias("number", "key_hash"))
        counts = exploded.groupBy("number", "key_hash").count()
        salt_count = F.ceil(
            self._slice_count
            * len(self._keys)
            * F.col("count")
            / scalar_aggregate(counts, F.sum("count"))
        )
        frequent_keys = counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS).select(
            "number", "key_hash", salt_count.alias("slices")
        )
        return frequent_keys.filter(F.col("slices") > 1).collect()


def _with_salt(
    df: DataFrame,
    key_hash: Column,
    hot_keys: dict[int, int],
    salt_func: Callable[[Column], Column],
) -> DataFrame:
    """Add a ``salt`` column by applying ``salt_func`` to the number of salt buckets for each row's key."""
    entries = [
        {"hot_hash": hot_hash, "hot_slices": count}
        for hot_hash, count in hot_keys.items()
    ]
    entries = literal_array(entries, "struct<hot_hash:bigint,hot_slices:int>")
    hot_keys_df = F.broadcast(df.sparkSession.range(1).select(F.inline(entries)))
    salt_count = F.coalesce("hot_slices", F.lit(1))
    return df.join(hot_keys_df, key_hash == F.col("hot_hash"), "left").select(
        *df.columns, salt_func(salt_count).alias(SALT_COLUMN)
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: HotKeyDetector | None = None,
    salted: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``.

    If ``lookup_df`` is small, this is a plain join and Spark decides whether to broadcast. Otherwise both
    sides are shuffled: the rows of each hot key (including null) are salted, and the matching lookup
    rows are replicated for every salt value. Either way, the result is the same as ``df.join``.
    ``probe`` is a detector built on similarly distributed data. Without one, ``df`` is sampled unless it is streaming.
    Set ``salted`` if :func:`aggregate_by_key` already salted ``df`` along this key with this probe, to avoid a reshuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = column_list(on)
    unsalted_df = df.drop(SALT_COLUMN) if salted else df
    if is_small(lookup_df):
        return unsalted_df.join(lookup_df, keys, how)
    probe = probe or HotKeyDetector(df, keys)

    def shuffle_join(join_keys: list[str], *sides: DataFrame) -> DataFrame:
        left, right = (
            side.repartition(probe.tasks, *join_keys) if probe.tasks else side
            for side in sides
        )
        return left.join(right, join_keys, how)

    if not (hot_keys := probe.slices(keys)):
        return shuffle_join(keys, unsalted_df, lookup_df)

    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    # Hashing the id preserves predicate pushdown. Rows without an id may all be identical, so they use the
    # partition id. Unlike a random salt, both are reproducible when tasks rerun after an executor is lost.
    row_hash = F.xxhash64("id") if "id" in df.columns else F.spark_partition_id()
    salted_df = (
        df
        if salted
        else _with_salt(
            df, key_hash, hot_keys, lambda salt_count: F.pmod(row_hash, salt_count)
        )
    )
    replicated_df = _with_salt(
        lookup_df,
        key_hash,
        hot_keys,
        lambda salt_count: F.explode(F.sequence(F.lit(0), salt_count - 1)),
    )
    return shuffle_join([*keys, SALT_COLUMN], salted_df, replicated_df).drop(
        SALT_COLUMN
    )


def with_group_aggregates(
    df: DataFrame,
    by: str | Sequence[str],
    aggregates: Mapping[str, Column],
    probe: HotKeyDetector | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to a window partitioned on ``by``.

    Only non-skewed groups use a window. Hot groups are aggregated in parallel and the results are
    broadcast back, so their rows are not shuffled. The broadcast has just one row per hot key.
    """
    keys = column_list(by)
    window_cols = {
        name: aggregate.over(Window.partitionBy(keys))
        for name, aggregate in aggregates.items()
    }
    hot_keys = (probe or HotKeyDetector(df, keys)).slices(keys)
    if not hot_keys:
        return df.withColumns(window_cols)

    is_hot = F.xxhash64(*keys).isin(list(hot_keys))
    hot_df = df.filter(is_hot).withColumn("hot_group", F.struct(*keys))
    hot_aggregates = hot_df.groupBy("hot_group").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    hot_df = hot_df.join(F.broadcast(hot_aggregates), "hot_group").drop("hot_group")
    return df.filter(~is_hot).withColumns(window_cols).unionByName(hot_df)


def aggregate_by_key(
    df: DataFrame,
    by: str | Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    tasks: int | None,
    probe: HotKeyDetector | None = None,
    along: str | None = None,
) -> DataFrame:
    """Compute ``agg_func(df)`` for an aggregation with about as many groups as rows, where no group spans two keys.

    Map-side aggregation saves little here and holds a whole input split in memory, so ``df`` is first repartitioned
    into ``tasks`` partitions, unless that is None. Rows of hot keys skip the repartition and are aggregated in parallel.

    Set ``along`` to partition by one column of the key, so that rows compress well and a join on that column needs no
    further shuffle. This requires a fine ``probe`` of both the key and the column. The column's hot values are split
    by a ``salt``, which is the same for all rows of a key and which ``agg_func`` must also group by.
    """
    if tasks is None:
        return agg_func(df.withColumn(SALT_COLUMN, F.lit(0)) if along else df)
    keys = partition_cols = column_list(by)
    probe = probe or HotKeyDetector(df, keys)
    key_hash = F.xxhash64(*keys)
    if along and (salt_counts := probe.slices(along)):
        df = _with_salt(
            df,
            F.xxhash64(along),
            salt_counts,
            lambda salt_count: F.pmod(key_hash, salt_count).cast("int"),
        )
        partition_cols = [along, SALT_COLUMN]
    elif along:
        df = df.withColumn(SALT_COLUMN, F.lit(0))
        partition_cols = [along]
    if not (hot_hashes := probe.hottest(keys)):
        return agg_func(df.repartition(tasks, *partition_cols))

    is_hot = key_hash.isin(hot_hashes)
    return agg_func(df.filter(~is_hot).repartition(tasks, *partition_cols)).unionByName(
        agg_func(df.filter(is_hot))
    )
