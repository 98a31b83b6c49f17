"""Generate all pairs within a group, for results that inherently need one row per pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import estimate_task_count
from tillhouse.operators.skew import with_group_aggregates


def tiled_pairs(
    df: DataFrame, group_cols: Sequence[str], member_col: str, tile_size: int = 256
) -> DataFrame:
    """Return one row per pair of members in a group, with non-group columns suffixed ``_a`` and ``_b``.

    The smaller member is ``a``. Each group is hashed into blocks of about ``tile_size`` members, and each
    pair of blocks gets its own join key. No key therefore produces much more than ``tile_size``
    squared rows, and a large group is distributed across all tasks.
    """
    value_cols = [column for column in df.columns if column not in group_cols]
    with_group_size = with_group_aggregates(
        df, group_cols, {"members": F.count("*")}
    ).filter(F.col("members") > 1)
    with_block_count = with_group_size.withColumn(
        "blocks", F.ceil(F.col("members") / tile_size)
    )
    member_block = F.pmod(F.xxhash64(member_col), F.col("blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    join_keys = [*group_cols, "block_a", "block_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        suffixed_cols = [
            F.col(column).alias(f"{column}_{side}") for column in value_cols
        ]
        replicated = with_block_count.select(
            *group_cols,
            *suffixed_cols,
            member_block.alias(f"block_{side}"),
            all_blocks.alias(f"block_{other_side}"),
        )
        return replicated.repartition(estimate_task_count(df), *join_keys)

    pairs = build_join_side("a", "b").join(build_join_side("b", "a"), join_keys)
    return pairs.filter(F.col(f"{member_col}_a") < F.col(f"{member_col}_b")).drop(
        "block_a", "block_b"
    )
