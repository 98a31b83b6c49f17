"""A linear classifier on character n-grams that are scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark computes the ratios by summing each n-gram's weight per class over all labelled texts. Uninformative
n-grams are dropped by feature selection, and logistic regression learns a coefficient for each of the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillhouse.llm.arrays import (
    code_points,
    to_list_array,
    flag_run_starts,
    wrap_texts,
    slice_by_bytes,
)
from tillhouse.llm.frames import make_arrow_text_udf, with_derived_columns
from tillhouse.operators.sizes import estimate_task_count
from tillhouse.sources.scratch import Scratch

NGRAM_SIZES = (3, 5, 7)

_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 16
_TASK_BYTES = 32 << 20
_SEPARATOR_CHARS = '.,;:?"()\t\n\r'
_ASCII_FOLD_TABLE = np.array(
    [ord(" ") if chr(code) in _SEPARATOR_CHARS else code for code in range(128)],
    np.uint32,
)
# Sum weights as fixed-point integers so that the ratios don't depend on row order.
_WEIGHT_SCALE = 4096
_PRIOR_WEIGHT = 2.5
_MIN_EVIDENCE = 2.75
_MIN_RATIO = 0.5


def compute_ngram_weights(
    texts: pa.Array, sizes: tuple[int, ...], wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and weight of each text's distinct n-grams.

    ``wanted`` is an optional boolean mask of the buckets to include. The weight is log(1 + count per 1,000
    characters). It uses frequency rather than presence because any n-gram can occur in a long enough text.
    """
    codes, offsets = code_points(wrap_texts(pc.utf8_lower(texts), " ", " "))
    codes = np.where(codes < 128, _ASCII_FOLD_TABLE.take(codes, mode="clip"), codes)
    lengths = np.diff(offsets)
    row_keys = np.repeat(np.arange(len(texts)) << _BUCKET_BITS, lengths)
    hashes, keys = np.zeros(len(codes), np.uint32), []
    for size in range(1, max(sizes) + 1):
        end_codes = codes[size - 1 :]
        hashes = (hashes[: len(end_codes)] + end_codes) * _HASH_MULTIPLIER
        if size in sizes:
            buckets = hashes >> (32 - _BUCKET_BITS)
            same_row = row_keys[: len(end_codes)] == row_keys[size - 1 :]
            positions = np.flatnonzero(
                same_row if wanted is None else same_row & wanted.take(buckets)
            )
            keys.append(row_keys[positions] | buckets[positions])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(flag_run_starts(keys))
    row_indices = keys[run_starts] >> _BUCKET_BITS
    buckets = keys[run_starts] & (_NUM_BUCKETS - 1)
    length_norms = 1000 / (lengths + 200)
    return (
        row_indices,
        buckets,
        np.log1p(np.diff(run_starts, append=len(keys)) * length_norms[row_indices]),
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )


def _coalesce_to_large_tasks(df: DataFrame) -> DataFrame:
    """Coalesce into large partitions, since a task emits its full sums or gradient however small its input is."""
    return df.coalesce(estimate_task_count(df, _TASK_BYTES))


def _sum_by_class(
    batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram weights by class within a partition, yielding one row per non-empty bucket."""
    class_sums = np.zeros(2 * _NUM_BUCKETS, np.int64)
    doc_freqs = np.zeros(_NUM_BUCKETS, np.int32)
    for batch in _slice_batches(batches):
        row_indices, buckets, weights = compute_ngram_weights(batch["text"], sizes)
        labels = batch["label"].to_numpy().astype(np.int64)
        np.add.at(
            class_sums,
            2 * buckets + labels[row_indices],
            np.ceil(weights * _WEIGHT_SCALE).astype(np.int64),
        )
        np.add.at(doc_freqs, buckets, np.int32(1))
    for bucket_ids in np.array_split(np.flatnonzero(doc_freqs), 16):
        clean_sums = class_sums[2 * bucket_ids]
        toxic_sums = class_sums[2 * bucket_ids + 1]
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "clean": clean_sums,
                "toxic": toxic_sums,
                "texts": doc_freqs[bucket_ids],
            }
        )


def _compute_log_count_ratios(
    examples_df: DataFrame, sizes: tuple[int, ...], scratch: Scratch
) -> tuple[np.ndarray, np.ndarray]:
    """Select the informative buckets and return them with their log-count ratios.

    A bucket must occur in at least two texts and pass a likelihood-ratio test. With enough rows every
    common n-gram passes that test, so buckets with a ratio close to 0 are dropped as well.
    """
    partial_sums_df = examples_df.mapInArrow(
        partial(_sum_by_class, sizes=sizes),
        "bucket long, clean long, toxic long, texts int",
    )
    sum_exprs = [
        (F.sum(class_name) / _WEIGHT_SCALE).alias(class_name)
        for class_name in ("toxic", "clean")
    ]
    counts_df = scratch.materialize(
        partial_sums_df.groupBy("bucket").agg(*sum_exprs, F.sum("texts").alias("texts"))
    )
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return np.zeros(0, np.int64), np.zeros(0)
    class_shares = {
        "toxic": toxic_total / (toxic_total + clean_total),
        "clean": clean_total / (toxic_total + clean_total),
    }

    def llr_term(class_name: str) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * class_shares[class_name]
        return F.when(
            F.col(class_name) > 0,
            F.col(class_name) * F.log(F.col(class_name) / expected),
        ).otherwise(0)

    def log_rate(class_name: str) -> Column:
        return F.log(F.col(class_name) / class_shares[class_name] + _PRIOR_WEIGHT)

    log_likelihood_ratio = llr_term("toxic") + llr_term("clean")
    ratio = log_rate("toxic") - log_rate("clean")
    selected_df = counts_df.filter(
        (F.col("texts") > 1)
        & (log_likelihood_ratio > _MIN_EVIDENCE)
        & (F.abs(ratio) >= _MIN_RATIO)
    )
    ratio_table = selected_df.select("bucket", ratio).toArrow().sort_by("bucket")
    return ratio_table[0].to_numpy(), ratio_table[1].to_numpy()


def _build_scaled_features(
    batches: Iterator[pa.RecordBatch],
    sizes: tuple[int, ...],
    telling: np.ndarray,
    ratios: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield labels and sparse feature vectors in MLlib's storage layout. ``telling`` holds the selected buckets."""
    bucket_mask = np.zeros(_NUM_BUCKETS, bool)
    bucket_mask[telling] = True
    for batch in _slice_batches(batches):
        row_indices, buckets, weights = compute_ngram_weights(
            batch["text"], sizes, bucket_mask
        )
        feature_indices = np.searchsorted(telling, buckets).astype(np.int32)
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        vector_fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(telling), np.int32),
            "indices": to_list_array(feature_indices, offsets),
            "values": to_list_array(weights * ratios[feature_indices], offsets),
        }
        yield pa.record_batch(
            {
                "label": batch["label"],
                "features": pa.record_batch(vector_fields).to_struct_array(),
            }
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash ``buckets``, at most 2 ** 22, with their log-count ``ratios`` and learned ``coefficients``."""

    sizes: tuple[int, ...]
    buckets: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def _scorer(self):
        scaled_coefficients = np.zeros(_NUM_BUCKETS, np.float32)
        scaled_coefficients[self.buckets] = self.ratios * self.coefficients
        bucket_mask = scaled_coefficients != 0

        def score_batch(texts: pa.Array) -> dict:
            row_indices, buckets, weights = compute_ngram_weights(
                texts, self.sizes, bucket_mask
            )
            margins = (
                np.bincount(
                    row_indices, weights * scaled_coefficients[buckets], len(texts)
                )
                + self.intercept
            )
            return {"score": np.exp(-np.logaddexp(0, -margins))}

        return score_batch

    def score(
        self, documents_df: DataFrame, threshold: float = 0.3, text_column: str = "text"
    ) -> DataFrame:
        """Add a ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is at least ``threshold``, else 0.

        The score depends only on the full text, so identical texts get identical scores. A null or empty text
        has no n-grams and is scored from the intercept alone. Existing columns with the output names are
        overwritten, and empty input gives empty output.
        """
        score_struct = make_arrow_text_udf(self._scorer, "score double", _SLICE_BYTES)(
            F.col(text_column)
        )
        return with_derived_columns(
            documents_df,
            score_struct,
            lambda result: {
                "score": result["score"],
                "predicted": (result["score"] >= threshold).cast("int"),
            },
        )


def fit_toxicity(
    labelled_df: DataFrame,
    sizes: tuple[int, ...] = NGRAM_SIZES,
    penalty: float = 1.0,
    label_column: str = "toxic",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on all rows labelled 0 or 1, with an L2 ``penalty`` on the coefficients.

    Rows with a null or any other label are ignored, null text is treated as empty, and duplicate rows are kept.
    With no rows, a single class or no informative n-grams, every text scores the smoothed fraction of toxic rows.
    """
    label = F.col(label_column).cast("double")
    text = F.make_valid_utf8(text_column)
    with Scratch(labelled_df.sparkSession) as scratch:
        examples_df = labelled_df.select(
            label.alias("label"), text.alias("text")
        ).filter(F.col("label").isin(0, 1))
        examples_df = scratch.materialize(examples_df)
        row_count, toxic_count = examples_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        selected_buckets, ratios = _compute_log_count_ratios(
            _coalesce_to_large_tasks(examples_df), sizes, scratch
        )
        if not len(selected_buckets):
            return ToxicityModel(
                sizes,
                selected_buckets,
                ratios,
                ratios,
                math.log((toxic_count + 0.1) / (row_count - toxic_count + 0.9)),
            )

        vectorize = partial(
            _build_scaled_features, sizes=sizes, telling=selected_buckets, ratios=ratios
        )
        schema = StructType().add("label", DoubleType()).add("features", VectorUDT())
        features_df = scratch.materialize(examples_df.mapInArrow(vectorize, schema))
        estimator = LogisticRegression(
            regParam=penalty / row_count, standardization=False, maxIter=60, tol=1e-4
        )
        lr_model = estimator.fit(_coalesce_to_large_tasks(features_df))
        return ToxicityModel(
            sizes,
            selected_buckets,
            ratios,
            lr_model.coefficients.toArray(),
            lr_model.intercept,
        )
