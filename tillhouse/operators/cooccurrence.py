"""Exact item co-occurrence counts that avoid a quadratic cost for very large baskets.

Pairs are enumerated only for baskets of bounded size. Larger baskets are instead probed for candidate
pairs that could still reach the minimum support. Candidates are the pairs seen in a small basket, plus
those that pass a prefix filter on the large ones: two items that share ``n`` large baskets share one
that is not among the ``n - 1`` largest of either (Chaudhuri, Ganti and Kaushik, 2006). A single receipt
containing the whole catalogue therefore costs one probe per candidate and generates no pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.pairs import tiled_pairs
from tillhouse.operators.sizes import estimate_task_count
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import Scratch, materialize

MAX_LISTED_ITEMS = 256

_PAIR_COLUMNS = ["item_a", "item_b"]


def _pairs_from_arrays(items_df: DataFrame, basket_keys: list[str]) -> DataFrame:
    partitioned_df = items_df.repartition(estimate_task_count(items_df), *basket_keys)
    baskets_df = partitioned_df.groupBy(basket_keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded_df = baskets_df.select(
        *basket_keys, "items", F.posexplode("items").alias("position", "item_a")
    )
    remaining_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded_df.select(
        *basket_keys, "item_a", F.explode(remaining_items).alias("item_b")
    )


def _prefix_pairs(
    large_items_df: DataFrame, group_keys: list[str], min_support: int
) -> DataFrame:
    size_window = Window.partitionBy(*group_keys, "item").orderBy(
        F.desc("basket_size"), "basket"
    )
    suffixes_df = large_items_df.withColumn(
        "rank", F.row_number().over(size_window)
    ).filter(F.col("rank") < min_support)
    prefixes_df = large_items_df.join(
        suffixes_df, [*group_keys, "basket", "item"], "left_anti"
    ).drop("basket_size")
    return tiled_pairs(prefixes_df, [*group_keys, "basket"], "item")


def _match_candidate_pairs(
    candidates_df: DataFrame,
    large_items_df: DataFrame,
    group_keys: list[str],
    min_support: int,
) -> DataFrame:
    """Find the large baskets that contain both items of a candidate pair, joining on the rarer item first."""
    item_counts_df = large_items_df.groupBy(*group_keys, "item").count()
    for item_column in _PAIR_COLUMNS:
        renamed_counts_df = item_counts_df.withColumnsRenamed(
            {"item": item_column, "count": f"{item_column}_baskets"}
        )
        candidates_df = skew_join(
            candidates_df, renamed_counts_df, [*group_keys, item_column]
        )
    a_is_rarer = F.col("item_a_baskets") <= F.col("item_b_baskets")
    rare_item = F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b"))
    common_item = F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a"))
    pruned_df = candidates_df.filter(
        F.col("listed") + F.least("item_a_baskets", "item_b_baskets") >= min_support
    )
    basket_items_df = large_items_df.drop("basket_size")
    rare_matches_df = skew_join(
        pruned_df.withColumn("item", rare_item), basket_items_df, [*group_keys, "item"]
    )
    pair_matches_df = skew_join(
        rare_matches_df.withColumn("item", common_item),
        basket_items_df,
        [*group_keys, "basket", "item"],
        "left_semi",
    )
    return pair_matches_df.select(*group_keys, "basket", *_PAIR_COLUMNS)


def _pair_occurrences(
    items_df: DataFrame,
    group_keys: list[str],
    min_support: int,
    max_small_basket_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per basket and item pair. Only pairs with ``min_support`` in their group are guaranteed complete."""
    basket_keys = [*group_keys, "basket"]
    basket_sizes_df = items_df.groupBy(basket_keys).agg(
        F.count("*").alias("basket_size")
    )
    large_baskets_df = scratch.materialize(
        basket_sizes_df.filter(F.col("basket_size") > max_small_basket_size)
    )
    if large_baskets_df.isEmpty():
        return _pairs_from_arrays(items_df, basket_keys)

    small_basket_pairs_df = _pairs_from_arrays(
        skew_join(items_df, large_baskets_df, basket_keys, "left_anti"), basket_keys
    )
    large_items_df = scratch.materialize(
        skew_join(items_df, large_baskets_df, basket_keys)
    )
    prefix_pairs_df = _prefix_pairs(large_items_df, group_keys, min_support).withColumn(
        "listed", F.lit(0)
    )
    all_pairs_df = small_basket_pairs_df.withColumn("listed", F.lit(1)).unionByName(
        prefix_pairs_df
    )
    candidates_df = scratch.materialize(
        all_pairs_df.groupBy(*group_keys, *_PAIR_COLUMNS).agg(
            F.sum("listed").alias("listed")
        )
    )
    return small_basket_pairs_df.unionByName(
        _match_candidate_pairs(candidates_df, large_items_df, group_keys, min_support)
    )


def _count_frequent(
    occurrences_df: DataFrame, columns: Sequence[str], min_support: int
) -> DataFrame:
    return (
        occurrences_df.groupBy(*columns)
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )


def frequent_pairs(
    items_df: DataFrame, min_support: int, max_small_basket_size: int = MAX_LISTED_ITEMS
) -> DataFrame:
    """Return frequent pairs (``item_a`` < ``item_b``) and their ``baskets`` count from distinct (``basket``, ``item``) rows."""
    with Scratch(items_df.sparkSession) as scratch:
        return materialize(
            _count_frequent(
                _pair_occurrences(
                    items_df, [], min_support, max_small_basket_size, scratch
                ),
                _PAIR_COLUMNS,
                min_support,
            )
        )


def frequent_sets(
    items_df: DataFrame,
    min_support: int,
    max_size: int,
    max_small_basket_size: int = MAX_LISTED_ITEMS,
) -> DataFrame:
    """Return frequent itemsets of size 2 to ``max_size`` as a sorted ``items`` array and a ``baskets`` count.

    The input must have distinct (``basket``, ``item``) rows. Itemsets grow as in Eclat (Zaki, 2000): two
    frequent itemsets that differ only in their last item form a candidate. Each level therefore reduces
    to counting pairs, grouped by the shared leading items.
    """
    level_dfs = []
    with Scratch(items_df.sparkSession) as scratch:
        group_keys: list[str] = []
        extensions_df = skew_join(
            items_df,
            _count_frequent(items_df, ["item"], min_support),
            "item",
            "left_semi",
        )
        for size in range(2, max_size + 1):
            itemset_columns = [*group_keys, *_PAIR_COLUMNS]
            occurrences_df = _pair_occurrences(
                scratch.materialize(extensions_df),
                group_keys,
                min_support,
                max_small_basket_size,
                scratch,
            )
            frequent_df = materialize(
                _count_frequent(occurrences_df, itemset_columns, min_support)
            )
            level_dfs.append(
                frequent_df.select(F.array(itemset_columns).alias("items"), "baskets")
            )
            group_keys = [*group_keys, f"item_{size - 1}"]
            extensions_df = skew_join(
                occurrences_df, frequent_df, itemset_columns, "left_semi"
            )
            extensions_df = extensions_df.withColumnsRenamed(
                {"item_a": group_keys[-1], "item_b": "item"}
            )
    return union_all(level_dfs)
