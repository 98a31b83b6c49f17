"""Near-duplicate detection with circulant MinHash (Li and Li, 2021), LSH banding and exact Jaccard similarity."""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    expand_row_indices,
    to_list_array,
    mix64,
    ngram_hashes,
    sizes_to_offsets,
    row_sums,
    flag_run_starts,
    slice_by_bytes,
    word_hashes,
)
from tillhouse.llm.frames import make_arrow_text_udf
from tillhouse.llm.linking import BLOCK_BYTES, find_components_in_buckets
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.sources.scratch import Scratch, materialize

_UNIVERSE_SIZE = 1 << 20
_SHINGLES_PER_STEP = 1024
_PARITY_BITS = 1024
_SKETCH_SCHEMA = "id bigint, n_shingles bigint, set_sum bigint, set_check bigint, bands array<bigint>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the row offsets."""
    words, offsets = word_hashes(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    rows, positions = expand_row_indices(lengths)
    is_complete = positions + 1 >= np.minimum(lengths, width)[rows]
    shingles = ngram_hashes(words, positions, width)[is_complete]
    rows = rows[is_complete]
    for start, stop in pairwise(
        sizes_to_offsets(row_sums(is_complete, offsets)).tolist()
    ):
        shingles[start:stop].sort()
    is_distinct = flag_run_starts(shingles) | flag_run_starts(rows)
    return shingles[is_distinct], sizes_to_offsets(
        np.bincount(rows[is_distinct], minlength=len(texts))
    )


class CirculantMinHash:
    """MinHash that uses two permutations in total instead of one per signature coordinate.

    The first permutation randomizes a set's elements over the universe. Coordinate k is the set's minimum under
    the second, circularly shifted by k. All shifts of an element are contiguous, so they take a single memory read.
    """

    def __init__(self, coordinates: int, seed: int):
        rng = np.random.RandomState(seed)
        self.scatter = rng.permutation(_UNIVERSE_SIZE).astype(np.uint32)
        self.ranks = rng.permutation(_UNIVERSE_SIZE).astype(np.uint32)
        self._shifts = sliding_window_view(
            np.concatenate([self.ranks[-coordinates:], self.ranks]), coordinates
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set, where column k - 1 corresponds to the shift by k."""
        elements = self.scatter[shingles % _UNIVERSE_SIZE]
        min_hashes = np.full(
            (len(offsets) - 1, self._shifts.shape[1]), _UNIVERSE_SIZE, np.uint32
        )
        for row, (start, stop) in zip(min_hashes, pairwise(offsets.tolist())):
            for chunk_start in range(start, stop, _SHINGLES_PER_STEP):
                shifted = self._shifts[
                    elements[chunk_start : min(chunk_start + _SHINGLES_PER_STEP, stop)]
                ]
                np.minimum(row, shifted.min(axis=0), out=row)
        return min_hashes[:, ::-1]


def required_band_count(
    threshold: float, band_rows: int, false_negative_rate: float
) -> int:
    """Return the number of bands needed to miss a pair at the threshold with at most ``false_negative_rate``."""
    return (
        1
        if threshold == 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(threshold**band_rows))
        )
    )


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    keys = mix64(np.arange(bands))
    for coordinates in np.hsplit(signatures, signatures.shape[1] // bands):
        keys = mix64(keys + coordinates)
    return keys.view(np.int64)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, bands: int, band_rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    minhash = CirculantMinHash(bands * band_rows, seed)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            shingles, offsets = shingle_sets(batch["text"][row_slice], width)
            keys = _band_keys(minhash.signatures(shingles, offsets), bands)
            sketches = {
                "id": batch["id"][row_slice],
                "n_shingles": np.diff(offsets),
                "set_sum": row_sums(shingles, offsets).view(np.int64),
                "set_check": row_sums(mix64(shingles), offsets).view(np.int64),
                "bands": to_list_array(keys.ravel(), np.arange(len(offsets)) * bands),
            }
            yield pa.record_batch(sketches)


def _make_jaccard_matcher(texts: pa.Array, width: int, threshold: Fraction) -> Callable:
    shingles, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    sets = np.split(shingles, offsets[1:-1])
    # Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on the symmetric difference.
    bit_flips = np.zeros(len(texts) * _PARITY_BITS, np.uint8)
    np.add.at(
        bit_flips,
        expand_row_indices(sizes)[0] * _PARITY_BITS
        + (shingles % _PARITY_BITS).astype(np.int64),
        np.uint8(1),
    )
    bitmaps = np.packbits(bit_flips & 1).view(np.uint64).reshape(len(texts), -1)

    def meets_threshold(overlap: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            total_sizes - overlap
        )

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_sizes = sizes[left] + sizes[right]
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (total_sizes - hamming_distance) // 2, np.minimum(sizes[left], sizes[right])
        )
        overlap = np.zeros(len(left), np.int64)
        for pair in np.flatnonzero(meets_threshold(max_overlap, total_sizes)):
            overlap[pair] = len(
                np.intersect1d(sets[left[pair]], sets[right[pair]], assume_unique=True)
            )
        return (overlap > 0) & meets_threshold(overlap, total_sizes)

    return is_similar


def _filter_by_shingle_overlap(
    texts: DataFrame, width: int, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the nodes that share at least a ``threshold`` fraction of their shingles with other components.

    No other node can match another component. This prunes documents that merely share a passage, without
    pairwise comparisons.
    """

    def compute_shingles(text_batch: pa.Array) -> dict:
        shingles, offsets = shingle_sets(text_batch, width)
        return {"shingles": to_list_array(shingles.view(np.int64), offsets)}

    shingles_col = make_arrow_text_udf(
        lambda: compute_shingles, "shingles array<bigint>"
    )(F.col("text"))["shingles"].alias("shingles")
    shingled = scratch.materialize(
        texts.select("node", "component", F.hash("text").alias("version"), shingles_col)
    )
    shingles = shingled.select(
        "node", "component", "version", F.explode("shingles").alias("shingle")
    )
    component_ranges = with_group_aggregates(
        shingles,
        "shingle",
        {"lowest": F.min("component"), "highest": F.max("component")},
    )
    shared_count = F.count_if(F.col("lowest") < F.col("highest"))
    meets_threshold = (
        threshold.denominator * shared_count >= threshold.numerator * F.count("*")
    )
    return (
        component_ranges.groupBy("node", "version")
        .agg(meets_threshold.alias("enough"))
        .filter("enough")
        .select("node")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_rows: int = 5,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group near-duplicates and return each document's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two documents match if their shingle sets have a
    Jaccard similarity of at least ``threshold``. Each connected component is identified by its lowest id, and
    that document is kept. Candidate pairs are verified on the full sets, and the band count is chosen to miss a
    match with probability at most ``false_negative_rate``. Identical sets are merged first, so exact duplicates
    need no comparisons.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no shingles and
    matches nothing. Long texts are not truncated. Rows with a duplicate id each get an output row and are treated
    as versions of one document, which can match through any of them. A row with a null id is kept, with a null
    component. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    bands = required_band_count(threshold, band_rows, false_negative_rate)
    sketch_fn = partial(
        _compute_sketches,
        width=shingle_words,
        bands=bands,
        band_rows=band_rows,
        seed=seed,
    )
    similarity_args = {
        "width": shingle_words,
        "threshold": Fraction(threshold).limit_denominator(),
    }
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")
    )

    with Scratch(documents.sparkSession) as scratch:
        sketches = scratch.materialize(texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA))
        merged = with_group_aggregates(
            sketches, ["set_sum", "set_check"], {"first_id": F.min("id")}
        )
        is_eligible = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        node = F.when(is_eligible, F.col("first_id")).otherwise(F.col("id"))
        canonical_bands = F.when(
            is_eligible & (F.col("id") == F.col("first_id")), F.col("bands")
        )
        members = scratch.materialize(
            merged.select(
                "id", "n_shingles", node.alias("node"), canonical_bands.alias("bands")
            )
        )

        buckets = members.select("node", F.explode("bands").alias("bucket"))
        duplicate_edges = members.filter(F.col("id") != F.col("node")).select(
            F.col("id").alias("a"), F.col("node").alias("b")
        )
        matcher = partial(_make_jaccard_matcher, **similarity_args)
        prefilter = partial(
            _filter_by_shingle_overlap, **similarity_args, scratch=scratch
        )
        groups = find_components_in_buckets(
            buckets,
            texts.toDF("node", "text"),
            matcher,
            scratch,
            block_bytes,
            duplicate_edges,
            prefilter,
        )
        component = F.coalesce("component", "id")
        return materialize(
            members.join(groups.toDF("id", "component"), "id", "left").select(
                F.col("id").alias(id_column),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, with all their columns."""
    duplicates = find_near_duplicate_groups(
        documents, id_column=id_column, **options
    ).filter(~F.col("kept"))
    return documents.join(
        duplicates.hint("shuffle_hash"),
        documents[id_column] == duplicates[id_column],
        "left_anti",
    )
