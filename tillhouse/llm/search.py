"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and every block is
paired with every shard. A shard has one sorted list per dimension. Its top-k rows are found by scanning the lists
sequentially, and Spark merges the results across shards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_row_indices
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import Scratch, materialize

# Scan depths, as fractions of the list length, at which the score bounds are checked.
_SCAN_DEPTH_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 31 / 32, 1)
_QUERIES_PER_PASS = 128
_HITS_SCHEMA = "query_id bigint, vec_id bigint, size double, score bigint"


class SortedLists:
    """A shard's components sorted per dimension: descending for positive weights, ascending for negative ones."""

    def __init__(self, vectors: np.ndarray):
        ascending = np.argsort(vectors, axis=0, kind="stable")
        self._rows = np.hstack([ascending[::-1], ascending])
        self._values = np.take_along_axis(
            np.hstack([vectors, vectors]), self._rows, axis=0
        )

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows (unordered) and its scan depth. Ties go to the lower row index.

        An unscanned component lies between the last scanned value and the list's final value, which bounds the
        row's score. A query terminates once no other row's upper bound reaches its k-th highest lower bound.
        """
        num_rows, num_lists = self._rows.shape
        k = min(k, num_rows)
        # Scale the scores so that the row index can break ties without otherwise changing the order.
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]) * num_rows
        seen = np.zeros((num_rows, num_lists), bool)
        seen_values = np.zeros_like(self._values)
        top_rows = np.zeros((len(queries), k), np.int64)
        depths = np.zeros(len(queries), np.int64)
        active, candidates, depth = np.arange(len(queries)), np.arange(num_rows), 0
        for fraction in _SCAN_DEPTH_FRACTIONS:
            entries = slice(depth, depth := math.ceil(fraction * num_rows))
            seen[self._rows[entries], np.arange(num_lists)] = True
            seen_values[self._rows[entries], np.arange(num_lists)] = self._values[
                entries
            ]
            lower, upper = (
                weights[active]
                @ np.where(seen[candidates], seen_values[candidates], unseen_bound).T
                - candidates
                for unseen_bound in (self._values[-1], self._values[depth - 1])
            )
            may_qualify = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            done = may_qualify.sum(axis=1) == k
            top_rows[active[done]] = candidates[
                np.nonzero(may_qualify[done])[1]
            ].reshape(-1, k)
            depths[active[done]] = depth
            active, candidates = (
                active[~done],
                candidates[may_qualify[~done].any(axis=0)],
            )
            if not len(active):
                break
        return top_rows, depths


def _quantize_vectors(vector_arrays: list[pa.Array], scale: float) -> list[np.ndarray]:
    """Quantize to integer-valued matrices of equal width: float64 if every sum is exact, otherwise Python ints."""
    lengths = [pc.list_value_length(vectors).to_numpy() for vectors in vector_arrays]
    width = max(1, *(int(sizes.max()) for sizes in lengths))
    matrices = [np.zeros((len(sizes), width)) for sizes in lengths]
    for matrix, sizes, vectors in zip(matrices, lengths, vector_arrays):
        matrix[expand_row_indices(sizes)] = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * scale
        )
    score_bound = (
        math.prod(int(np.abs(matrix).max()) + 1 for matrix in matrices)
        * width
        * max(map(len, matrices))
    )
    return (
        matrices
        if score_bound < 2**52
        else [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, scale: float) -> pa.Table:
    query_ids, vec_ids, scores = [], [], []
    if len(block) and len(shard):
        shard = shard.sort_by("id")
        queries, vectors = _quantize_vectors(
            [table["vector"].combine_chunks() for table in (block, shard)], scale
        )
        sorted_lists = SortedLists(vectors)
        for start in range(0, len(queries), _QUERIES_PER_PASS):
            batch = slice(start, start + _QUERIES_PER_PASS)
            top_rows, _ = sorted_lists.best(queries[batch], k)
            query_ids += np.repeat(
                block["id"].to_numpy()[batch], top_rows.shape[1]
            ).tolist()
            vec_ids += shard["id"].to_numpy()[top_rows].ravel().tolist()
            scores += map(
                int, (queries[batch, None, :] * vectors[top_rows]).sum(axis=2).ravel()
            )
    hits = {
        "query_id": pa.array(query_ids, pa.int64()),
        "vec_id": pa.array(vec_ids, pa.int64()),
        "size": pa.array(
            [float(max(-(10**308), min(score, 10**308))) for score in scores],
            pa.float64(),
        ),
        "score": pa.array(
            [score if -(2**63) <= score < 2**63 else None for score in scores],
            pa.int64(),
        ),
    }
    return pa.table(hits)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double") * scale) < math.inf

    vectors_df = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & F.forall("vector", is_finite)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query, with columns query_id, rank, vec_id and score.

    Each component x is quantized to floor(``scale`` * x), and the score is the exact integer inner product. A score
    that overflows 64 bits is ranked by its floating-point value and returned as null. Ties go to the lower id, and
    duplicate vectors do not cause task skew.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter and empty
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    with Scratch(candidates.sparkSession) as scratch:
        queries, candidates = (
            scratch.materialize(
                _select_valid_vectors(df, id_column, vector_column, scale)
            )
            for df in (queries, candidates)
        )
        grid_shape = {
            "block": queries.count() // block_rows + 1,
            "shard": candidates.count() // shard_rows + 1,
        }
        num_partitions = min(
            4 * grid_shape["block"] * grid_shape["shard"],
            get_shuffle_partitions(candidates.sparkSession),
        )

        def group_by_grid_cell(df: DataFrame, hash_axis: str, replica_axis: str):
            bucketed_df = df.withColumn(
                hash_axis,
                F.pmod(F.xxhash64("id"), F.lit(grid_shape[hash_axis])).cast("int"),
            )
            replicated_df = bucketed_df.withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.lit(grid_shape[replica_axis] - 1))),
            )
            return replicated_df.repartition(num_partitions, "block", "shard").groupBy(
                "block", "shard"
            )

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, k + skip_own_id, scale)

        cogrouped = group_by_grid_cell(queries, "block", "shard").cogroup(
            group_by_grid_cell(candidates, "shard", "block")
        )
        hits_df = cogrouped.applyInArrow(search, _HITS_SCHEMA)
        if skip_own_id:
            hits_df = hits_df.filter(F.col("query_id") != F.col("vec_id"))
        rank_window = Window.partitionBy("query_id").orderBy(
            F.desc("size"), F.desc("score"), "vec_id"
        )
        ranked_df = hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        return materialize(ranked_df.select("query_id", "rank", "vec_id", "score"))
