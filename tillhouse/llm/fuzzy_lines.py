"""Corpus-wide fuzzy line deduplication using pigeonhole segment filtering and edit similarity."""

import string
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    SLICE_BYTES,
    expand_row_indices,
    slice_by_bytes,
    utf8_bytes,
    slice_by_weight,
)
from tillhouse.llm.frames import document_key, bind_once, with_joined_columns
from tillhouse.llm.linking import TASK_PER_TILE_CONF, find_components_in_tiles
from tillhouse.llm.segments import max_edit_distance, find_similarity_roots
from tillhouse.operators.frames import literal_array
from tillhouse.session import copy_session
from tillhouse.sources.scratch import Scratch, materialize

BLOCK_BYTES = 24 << 20

_IS_WORD_BYTE = np.array(
    [
        byte > 127 or chr(byte) in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)
_ASCII_FOLD_TABLE = bytes(
    byte if _IS_WORD_BYTE[byte] else ord(" ") for byte in range(256)
).lower()
_LINE_OVERHEAD_BYTES = 32
_LENGTH_BINS_PER_DOUBLING = 128
_PROBE_BLOCKS_PER_TILE = 3
_ROUTE_TYPE = "struct<grade:bigint,first_block:int,blocks:int>"


class _LengthBand(NamedTuple):
    """Adjacent length bins (``grades``) and the blocks that their lines are hash-partitioned into."""

    grades: list[Row]
    blocks: range

    def block_weight(self, min_length: int) -> int:
        """Estimate the size of one block, counting only lines of at least ``min_length``."""
        return -(
            -sum(
                length_bin["weight"]
                for length_bin in self.grades
                if length_bin["longest"] >= min_length
            )
            // len(self.blocks)
        )


def _fold_non_ascii(lines: pa.Array) -> pa.Array:
    """Lowercase non-ASCII lines and replace non-ASCII punctuation with spaces. ``_ASCII_FOLD_TABLE`` handles ASCII."""
    is_non_ascii = pc.invert(pc.string_is_ascii(lines))
    folded = pc.replace_substring_regex(
        pc.utf8_lower(lines.filter(is_non_ascii)), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return pc.replace_with_mask(lines, is_non_ascii, folded)


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Normalize each line to lowercase alphanumeric words separated by single spaces."""
    data, offsets = utf8_bytes(_fold_non_ascii(lines))
    data = np.frombuffer(data.tobytes().translate(_ASCII_FOLD_TABLE), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    buffers = (offsets - np.searchsorted(extra_spaces, offsets)).astype(
        np.int32
    ), np.delete(data, extra_spaces)
    return pc.ascii_trim(
        pa.StringArray.from_buffers(len(lines), *map(pa.py_buffer, buffers)), " "
    )


def _explode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for documents in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        line_lists = pc.split_pattern(documents["text"], "\n")
        lines, (row_indices, line_numbers) = line_lists.flatten(), expand_row_indices(
            pc.list_value_length(line_lists).to_numpy()
        )
        for chunk in slice_by_bytes(lines):
            key_columns = {
                "key": documents["key"].take(row_indices[chunk]),
                "line_no": line_numbers[chunk].astype(np.int32),
            }
            yield pa.record_batch(
                {**key_columns, "text": normalize_lines(lines[chunk])}
            )


def _distinct_normalized_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield normalized lines, deduplicated within each slice so that a frequent line cannot skew a tile."""
    for lines in _explode_lines(batches):
        yield pa.record_batch({"text": lines["text"].unique()})


def _length_bin(length: Column) -> Column:
    """Map a length to a narrow log-scale bin. Any corpus has fewer than 4,000 bins."""
    return F.floor(F.log2(length) * _LENGTH_BINS_PER_DOUBLING)


def _build_length_bands(length_bins: list[Row], block_bytes: int) -> list[_LengthBand]:
    """Pack length bins, shortest first, into bands of about one block each. An oversized bin gets several blocks."""
    bin_groups, remaining_bytes = [], 0
    for length_bin in sorted(length_bins):
        if length_bin["weight"] > remaining_bytes:
            bin_groups.append([])
            remaining_bytes = block_bytes
        bin_groups[-1].append(length_bin)
        remaining_bytes -= length_bin["weight"]

    bands, first_block = [], 0
    for bin_group in bin_groups:
        num_blocks = -(
            -sum(length_bin["weight"] for length_bin in bin_group) // block_bytes
        )
        bands.append(
            _LengthBand(bin_group, range(first_block, first_block + num_blocks))
        )
        first_block += num_blocks
    return bands


def _assign_blocks(lines: DataFrame, bands: list[_LengthBand]) -> DataFrame:
    """Return one row per distinct ``text``, with its assigned ``block``."""
    routes = [
        {
            "grade": length_bin["grade"],
            "first_block": band.blocks.start,
            "blocks": len(band.blocks),
        }
        for band in bands
        for length_bin in band.grades
    ]
    routes_df = lines.sparkSession.range(1).select(
        F.inline(literal_array(routes, _ROUTE_TYPE))
    )
    routed_df = lines.withColumn("grade", _length_bin(F.col("length"))).join(
        F.broadcast(routes_df), "grade"
    )
    blocked_df = routed_df.select(
        "text",
        (F.col("first_block") + F.pmod(F.hash("node"), F.col("blocks"))).alias("block"),
    )
    return blocked_df.repartitionById(
        bands[-1].blocks.stop if bands else 1, "block"
    ).distinct()


def _generate_tiles(
    blocked_df: DataFrame,
    bands: list[_LengthBand],
    similarity: Fraction,
    block_bytes: int,
) -> Iterator[DataFrame]:
    """Yield tiles that each scan one ``indexed`` block and a size-bounded set of ``probing`` blocks.

    Across its tiles, a block is compared with every line whose length is close enough to match one of its own.
    """
    if not bands:
        yield blocked_df
    block = F.col("block")
    for band_index, band in reversed(list(enumerate(bands))):
        min_length = band.grades[0]["shortest"] - max_edit_distance(
            band.grades[0]["shortest"], similarity
        )
        candidate_bands = [
            other
            for other in bands[: band_index + 1]
            if other.grades[-1]["longest"] >= min_length
        ]
        probe_blocks, weights = zip(
            *(
                (block_id, other.block_weight(min_length))
                for other in candidate_bands
                for block_id in other.blocks
            )
        )
        for probe_slice in slice_by_weight(
            np.array(weights), _PROBE_BLOCKS_PER_TILE * block_bytes
        ):
            for indexed_block in band.blocks:
                is_indexed = block == indexed_block
                is_probing = block.isin(*probe_blocks[probe_slice])
                tile_df = blocked_df.filter(
                    (is_indexed | is_probing) & (F.col("length") >= min_length)
                )
                yield tile_df.select(
                    "node",
                    "text",
                    is_indexed.alias("indexed"),
                    is_probing.alias("probing"),
                )


def _find_tile_roots(tile: pa.RecordBatch, similarity: Fraction) -> np.ndarray:
    return find_similarity_roots(
        tile["text"],
        np.array(tile["indexed"], bool),
        np.array(tile["probing"], bool),
        similarity,
    )


def _build_cleaned_columns(text_column: str, found: Column) -> dict[str, Column]:
    text = F.col(text_column)
    kept_line_numbers = F.coalesce(found["kept"], F.array())
    line_count = F.coalesce(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1,
        F.lit(0),
    )
    cleaned_text = bind_once(
        F.split(text, "\n"),
        lambda lines: F.array_join(
            F.transform(kept_line_numbers, lambda i: lines[i]), "\n"
        ),
    )
    return {
        text_column: F.when(F.size(kept_line_numbers) == line_count, text).otherwise(
            cleaned_text
        ),
        "n_lines": line_count.cast("bigint"),
        "n_removed_lines": (line_count - F.size(kept_line_numbers)).cast("bigint"),
    }


def remove_duplicate_lines(
    documents: DataFrame,
    similarity: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove exact and near-duplicate lines from all documents, adding ``n_lines`` and ``n_removed_lines``.

    Lines are compared after :func:`normalize_lines`, and exact matches are always grouped. Other pairs are linked
    if 1 - edit distance / longer length is at least ``similarity``. Every such pair is found, regardless of where
    its edits are. The first line of each connected component, by id and position, is kept in its original form.

    Lines of similar length are compared in tiles, each of which indexes at most about ``block_bytes`` characters.
    The block size does not affect the result. Each distinct line is stored once and tiles scan it in place, so
    shuffle size and disk usage are linear in the input. The number of tiles, and therefore the run time, is
    quadratic in the amount of text in lines of similar length.

    Lines without a letter or digit are always kept. A null text stays null and has zero lines, a text whose lines
    are all removed becomes empty, and long lines are never truncated. Null ids sort first. Rows with the same id
    and text are treated as one document and get the same result; different texts with the same id are ordered by
    hash. Existing ``n_lines`` and ``n_removed_lines`` columns are overwritten. Empty input gives empty output.
    """
    threshold = Fraction(similarity).limit_denominator()
    key = document_key(id_column, text_column)
    if not 0 < threshold <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    texts_df = documents.filter(F.col(text_column).isNotNull())
    texts_df = texts_df.select(
        key.alias("key"), F.make_valid_utf8(text_column).alias("text")
    )
    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, line_no int, text string"
    length = F.col("length")
    first_occurrence = F.min(F.struct("key", "line_no")).alias("first")
    derived_columns = {
        "node": F.xxhash64("text"),
        "length": F.length("text").cast("bigint"),
    }
    can_fuzzy_match = (length > 0) & (
        (length + 1) * (1 - threshold).numerator >= (1 - threshold).denominator
    )

    with Scratch(copy_session(documents.sparkSession, TASK_PER_TILE_CONF)) as scratch:
        lines_df = texts_df.mapInArrow(_explode_lines, schema).withColumns(
            derived_columns
        )
        node = (
            F.when(length > 0, F.col("node"))
            .otherwise(F.xxhash64("key", "line_no"))
            .alias("node")
        )
        distinct_df = scratch.materialize(
            lines_df.groupBy(node, "length")
            .agg(first_occurrence)
            .select("first.*", "node", "length")
        )

        length_bounds = F.min(length).alias("shortest"), F.max(length).alias("longest")
        grouped_by_bin = distinct_df.filter(can_fuzzy_match).groupBy(
            _length_bin(length).alias("grade")
        )
        length_bins = grouped_by_bin.agg(
            *length_bounds, F.sum(length + _LINE_OVERHEAD_BYTES).alias("weight")
        ).collect()
        bytes_per_core = (
            sum(length_bin["weight"] for length_bin in length_bins)
            // documents.sparkSession.sparkContext.defaultParallelism
        )
        block_bytes = min(block_bytes, max(bytes_per_core, SLICE_BYTES))
        bands = _build_length_bands(length_bins, block_bytes)
        candidates_df = (
            texts_df.mapInArrow(_distinct_normalized_lines, "text string")
            .withColumns(derived_columns)
            .filter(can_fuzzy_match)
        )
        blocked_df = scratch.materialize(
            _assign_blocks(candidates_df, bands).withColumns(derived_columns),
            partition_by="block",
        )
        tiles = _generate_tiles(blocked_df, bands, threshold, block_bytes)
        components_df = find_components_in_tiles(
            tiles, partial(_find_tile_roots, similarity=threshold), scratch
        )

        deduplicated_df = (
            distinct_df.join(components_df, "node", "left")
            .groupBy(F.coalesce("component", "node"))
            .agg(first_occurrence)
        )
        kept_lines_df = (
            deduplicated_df.select("first.*")
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("line_no")).alias("kept"))
        )
        return with_joined_columns(
            documents,
            key,
            materialize(kept_lines_df),
            partial(_build_cleaned_columns, text_column),
        )
