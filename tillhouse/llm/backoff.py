"""Stupid Backoff scoring (Brants et al., 2007), implemented as a join between n-grams and their counts.

For each order, texts are exploded into n-grams, which are pre-aggregated within each block of texts and
hash-partitioned. Each partition aggregates its part of the count table and joins it to its own n-grams.
The joined counts are shuffled back to their blocks, where word log scores are summed per document.

N-grams are shuffled as one array per block and partition, since one row per n-gram would triple the shuffle size.
Deduplicating n-grams within each block avoids partition skew, and no task ever holds the full count table.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    expand_row_indices,
    to_list_array,
    ngram_hashes,
    flag_run_starts,
    slice_by_bytes,
    word_hashes,
)
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import Scratch, materialize

_NGRAMS_SCHEMA = (
    "block bigint, scored boolean, part bigint, ngrams array<bigint>, counts array<int>"
)
_JOINED_SCHEMA = "block bigint, part bigint, counts binary, large_counts array<bigint>"
_LARGE_COUNT_SENTINEL = 255
_SCORE_FIELDS = (
    "n_words bigint, n_unknown_words bigint, n_backoffs bigint, log_score double"
)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for documents in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], block_bytes)
    ):
        lengths, block_offsets = np.diff(word_hashes(documents["text"])[1]), np.array(
            [0, len(documents)]
        )
        block = {
            name: to_list_array(documents[name], block_offsets)
            for name in ("id", "text")
        }
        yield pa.record_batch(
            block
            | {"words": [lengths.sum()], "worded_texts": [np.count_nonzero(lengths)]}
        )


def _run_lengths(run_starts: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(run_starts), append=len(run_starts))


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts, sorted and range-partitioned by hash."""
    for batch in batches:
        for block, counted, scored, texts in zip(
            *(batch[name] for name in ("block", "counted", "scored", "text"))
        ):
            words, offsets = word_hashes(texts.values)
            ngrams = np.sort(
                ngram_hashes(words, expand_row_indices(np.diff(offsets))[1], order)
            )
            is_first = flag_run_starts(ngrams)
            ngrams = ngrams[is_first]
            counts = _run_lengths(is_first) * counted.as_py()
            partition_ids = ((ngrams >> 32) * np.uint64(partitions) >> 32).view(
                np.int64
            )
            bounds = np.append(
                np.flatnonzero(flag_run_starts(partition_ids)), len(partition_ids)
            )
            exploded = {
                "block": pa.repeat(block, len(bounds) - 1),
                "scored": pa.repeat(scored, len(bounds) - 1),
                "part": partition_ids[bounds[:-1]],
                "ngrams": to_list_array(ngrams.view(np.int64), bounds),
                "counts": to_list_array(counts.astype(np.int32), bounds),
            }
            yield pa.record_batch(exploded)


def _count_and_join(partition: pa.Table) -> pa.Table:
    """Aggregate one partition of the count table and join the totals back to each scored block's n-grams."""
    ngrams = partition["ngrams"].combine_chunks()
    ngram_ids = ngrams.flatten().dictionary_encode().indices.to_numpy()
    count_table = np.bincount(
        ngram_ids, partition["counts"].combine_chunks().flatten().to_numpy()
    ).astype(np.int64)
    counts = count_table[ngram_ids]
    offsets = ngrams.offsets.to_numpy()
    # Nearly all counts fit in one byte. The rest are replaced by a sentinel and stored in large_counts.
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.minimum(counts, _LARGE_COUNT_SENTINEL).astype(np.uint8)),
    ]
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_SENTINEL)
    joined = {
        "block": partition["block"],
        "part": partition["part"],
        "counts": pa.Array.from_buffers(pa.binary(), len(partition), buffers),
        "large_counts": to_list_array(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }
    return pa.table(joined).filter(partition["scored"])


def _unpack_counts(joined: pa.Table) -> np.ndarray:
    counts = np.frombuffer(b"".join(joined["counts"].to_pylist()), np.uint8).astype(
        np.int64
    )
    counts[counts == _LARGE_COUNT_SENTINEL] = (
        joined["large_counts"].combine_chunks().flatten().to_numpy()
    )
    return counts


def _occurrence_counts(
    ngrams: np.ndarray, rows: np.ndarray, totals: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the corpus count for each n-gram occurrence, excluding its own document if ``leave_one_out`` is set."""
    sort_order = np.argsort(ngrams, kind="stable")
    run_starts = flag_run_starts(ngrams[sort_order])
    doc_counts = _run_lengths(run_starts | flag_run_starts(rows[sort_order]))
    counts = np.zeros(len(ngrams), np.int64)
    counts[sort_order] = np.repeat(
        totals, _run_lengths(run_starts)
    ) - leave_one_out * np.repeat(doc_counts, doc_counts)
    return counts


def _score_block(
    block: pa.Table,
    joined: pa.Table,
    order: int,
    backoff: float,
    n_words: int,
    n_texts: int,
) -> pa.Table:
    hashes, offsets = word_hashes(block["text"][0].values)
    lengths = np.diff(offsets)
    leave_one_out = block["counted"][0].as_py()
    rows, positions = expand_row_indices(lengths)

    def get_counts(n: int) -> np.ndarray:
        totals = _unpack_counts(
            joined.filter(joined["order"].to_numpy() == n).sort_by("part")
        )
        return _occurrence_counts(
            ngram_hashes(hashes, positions, n), rows, totals, leave_one_out
        )

    counts = get_counts(1)
    unknown, backoffs = counts == 0, np.zeros(len(hashes), np.int64)
    scores = (
        np.maximum(counts, backoff)
        / np.maximum(n_words - leave_one_out * lengths, 1)[rows]
    )
    for n in range(2, order + 1):
        context_counts = np.where(
            positions == 0, n_texts - leave_one_out, np.roll(counts, 1)
        )
        counts = get_counts(n)
        scores = np.where(
            counts > 0, counts / np.maximum(context_counts, 1), backoff * scores
        )
        backoffs = np.where(counts > 0, 0, backoffs + 1)
    unknown, backoffs, logs = (
        np.bincount(rows, terms, len(lengths))
        for terms in (unknown, backoffs, np.log(scores))
    )
    sums = [
        lengths,
        unknown.astype(np.int64),
        backoffs.astype(np.int64),
        logs.astype(np.float64),
    ]
    return pa.table(
        [block["id"][0].values, *sums],
        ["id", "n_words", "n_unknown_words", "n_backoffs", "log_score"],
    )


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2 << 20,
    partition_words: int = 1_000_000,
) -> DataFrame:
    """Return each document's id, ``n_words``, ``n_unknown_words``, ``n_backoffs``, ``log_score`` and ``perplexity``.

    A word's score is its n-gram count divided by its context count or, for an unseen n-gram, ``backoff`` times the
    next lower-order score. Out-of-vocabulary words get a pseudo-count of ``backoff``. Words are case-sensitive and
    split on ASCII whitespace, and the start of a text acts as a context. ``log_score`` is a sum of natural logs.

    Counts come from the whole ``corpus``. If it is omitted, each document is scored against all other documents
    (leave-one-out), because its own n-grams would inflate its score regardless of content.

    Null or blank text has zero words, a log score of 0 and a null perplexity. Long texts are not truncated. Ids
    are passed through and may be null or duplicated; duplicate rows count as separate documents. Other columns
    are ignored, and empty input produces empty output.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be positive and the backoff above 0 and at most 1"
        )
    id_type = documents.schema[id_column].dataType.simpleString()

    def build_blocks(df: DataFrame, counted: bool, scored: bool) -> DataFrame:
        ids = F.col(id_column) if scored else F.lit(None).cast(id_type)
        schema = f"id array<{id_type}>, text array<string>, words bigint, worded_texts bigint"
        texts = df.select(ids.alias("id"), F.col(text_column).alias("text"))
        packed = texts.mapInArrow(
            partial(_pack_blocks, block_bytes=block_bytes), schema
        )
        return packed.withColumns({"counted": F.lit(counted), "scored": F.lit(scored)})

    blocks = build_blocks(documents, counted=corpus is None, scored=True)
    if corpus is not None:
        blocks = blocks.unionByName(build_blocks(corpus, counted=True, scored=False))
    with Scratch(documents.sparkSession) as scratch:
        # Materialize the blocks so their ids stay stable across passes and task retries.
        blocks = scratch.materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        corpus_aggs = [
            F.sum(F.when(F.col("counted"), F.col(name)))
            for name in ("words", "worded_texts")
        ]
        total_words, n_words, n_texts = (
            total or 0 for total in blocks.agg(F.sum("words"), *corpus_aggs).first()
        )
        partitions = total_words // partition_words + 1

        def join_counts(n: int) -> DataFrame:
            ngrams = blocks.drop("id").mapInArrow(
                partial(_explode_ngrams, order=n, partitions=partitions), _NGRAMS_SCHEMA
            )
            joined = ngrams.groupBy("part").applyInArrow(
                _count_and_join, _JOINED_SCHEMA
            )
            return scratch.materialize(joined).withColumn("order", F.lit(n))

        def score(block: pa.Table, joined: pa.Table) -> pa.Table:
            return _score_block(block, joined, order, backoff, n_words, n_texts)

        counts = union_all(join_counts(n) for n in range(order, 0, -1))
        by_block = (
            blocks.filter("scored").groupBy("block").cogroup(counts.groupBy("block"))
        )
        scores = materialize(
            by_block.applyInArrow(score, f"id {id_type}, {_SCORE_FIELDS}")
        )
    perplexity = F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )
