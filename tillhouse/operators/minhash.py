"""Estimate set similarity from MinHash signatures of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def signatures(df: DataFrame, key: str, element_col: str, num_bins: int) -> DataFrame:
    """Compute a MinHash ``signature`` of each key's elements by one-permutation hashing (Li, Owen and Zhang, 2012).

    Elements are assigned to bins by hash, and each bin keeps its minimum hash. As this is a plain ``min``,
    duplicates and row order do not affect the result. A signature has at most ``num_bins`` entries.
    """
    element_hash = F.xxhash64(element_col)
    min_hashes = df.groupBy(
        key, F.pmod(element_hash, F.lit(num_bins)).cast("int").alias("bin")
    )
    min_hashes = min_hashes.agg(F.min(element_hash).alias("least"))
    signature = F.struct(
        F.collect_list("bin").alias("bins"), F.collect_list("least").alias("minima")
    )
    return min_hashes.groupBy(key).agg(signature.alias("signature"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two signatures. The standard error is at most ``0.5 / sqrt(num_bins)``."""
    match_count = F.size(F.array_intersect(left["minima"], right["minima"]))
    return match_count / F.size(F.array_union(left["bins"], right["bins"]))
