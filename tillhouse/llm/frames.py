"""Helpers for adding result columns to a DataFrame while leaving its other columns unchanged."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import SLICE_BYTES, slice_by_bytes

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def _unused_column_name(df: DataFrame) -> str:
    existing = {column.lower() for column in df.columns}
    name = "found"
    while name in existing:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a per-element lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Add or replace the columns that ``build_columns`` derives from a single expensive expression, ``value``."""
    temp_column = _unused_column_name(df)
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(build_columns(F.col(temp_column))))
        .drop(temp_column)
    )


def with_joined_columns(
    df: DataFrame, key: Column, results: DataFrame, build_columns: ColumnsBuilder
) -> DataFrame:
    """Left join ``results`` on ``key`` and add or replace columns derived from the matched row (null if unmatched).

    Uses a shuffle hash join to avoid sorting ``df``, which holds full texts and is much larger than ``results``.
    """
    name = _unused_column_name(df)
    packed = results.select(F.struct(*results.columns).alias(name)).hint("shuffle_hash")
    return (
        df.join(packed, key == F.col(name)["key"], "left")
        .withColumns(dict(build_columns(F.col(name))))
        .drop(name)
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that distinguishes different texts with the same id. It sorts by id, nulls first."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def make_arrow_text_udf(
    setup: Callable[[], Callable[..., Mapping[str, object]]],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and optional extra columns and returns a struct of ``fields``.

    ``setup`` runs once per task and returns the function to apply to size-bounded slices of the columns.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = setup()
        for batch in batches:
            texts, *extra_cols = batch.flatten()
            for chunk in slice_by_bytes(texts, slice_bytes):
                yield pa.record_batch(
                    compute(texts[chunk], *(col[chunk] for col in extra_cols))
                ).to_struct_array()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each field or filter that references it.
    udf = F.arrow_udf(evaluate, f"struct<{fields}>").asNondeterministic()
    return lambda text, *extra_cols: udf(F.struct(F.make_valid_utf8(text), *extra_cols))
