"""Pseudonymize personal data with synthetic values, using one surrogate per entity across the whole corpus.

Tasks detect the mentions, Spark deduplicates them into entities, and each entity gets a surrogate derived from a
secret key. An entity whose surrogate collides with a real value or another surrogate is retried until none collide.
"""

from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_row_indices, sizes_to_offsets
from tillhouse.llm.entities import (
    NAME_PREFILTER,
    STRUCTURED_PREFILTER,
    find_name_mentions,
    generate_surrogate,
    format_surrogate,
    find_structured_mentions,
    remove_overlaps,
)
from tillhouse.llm.frames import (
    document_key,
    make_arrow_text_udf,
    with_derived_columns,
    with_joined_columns,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import Scratch, materialize

_SPAN_FIELDS = "start int, stop int, kind string"
_SPAN_TYPES = [("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]


def _find_matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _find_mentions(texts: pa.Array) -> dict:
    candidates_by_row = [[] for _ in range(len(texts))]
    lines_by_row = pc.split_pattern(texts.fill_null(""), "\n")
    lines, (rows, line_numbers) = lines_by_row.flatten(), expand_row_indices(
        pc.list_value_length(lines_by_row).to_numpy()
    )
    offsets = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    for line in _find_matching_indices(lines, STRUCTURED_PREFILTER):
        candidates_by_row[rows[line]] += find_structured_mentions(
            lines[line].as_py(), int(offsets[line] - offsets[line - line_numbers[line]])
        )
    for row in _find_matching_indices(texts, NAME_PREFILTER):
        candidates_by_row[row] += find_name_mentions(texts[row].as_py())
    mentions = [
        list(map(tuple, remove_overlaps(candidates)))
        for candidates in candidates_by_row
    ]
    return {
        "mentions": pa.array(
            mentions, pa.list_(pa.struct([*_SPAN_TYPES, ("value", pa.string())]))
        )
    }


def _make_surrogate_generator(key: bytes, attempt: int):
    def generate_batch(values: pa.Array, kinds: pa.Array) -> dict:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        return {
            "surrogate": pa.array(
                [
                    generate_surrogate(key, kind, value, attempt)
                    for kind, value in entities
                ],
                pa.string(),
            )
        }

    return generate_batch


def _apply_replacements(texts: pa.Array, edits: pa.Array) -> dict:
    replaced_texts, entities = [], []
    for text, row_edits in zip(texts.to_pylist(), edits.to_pylist()):
        parts, spans, cursor, shift = [], [], 0, 0
        for start, stop, kind, surrogate in (edit.values() for edit in row_edits or ()):
            replacement = format_surrogate(kind, text[start:stop], surrogate)
            parts += text[cursor:start], replacement
            spans.append((start + shift, start + shift + len(replacement), kind))
            cursor = stop
            shift = shift + len(replacement) - (stop - start)
        replaced_texts.append(text and "".join([*parts, text[cursor:]]))
        entities.append(spans)
    return {
        "text": pa.array(replaced_texts, pa.string()),
        "entities": pa.array(entities, pa.list_(pa.struct(_SPAN_TYPES))),
    }


def assign_surrogates(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that differs from every real entity value."""
    null_string = F.lit(None).cast("string")
    # Reserved surrogates share the window with a null kind and value, so they sort before every candidate.
    is_accepted = (
        F.row_number().over(Window.partitionBy("surrogate").orderBy("value", "kind"))
        == 1
    )
    reserved_dfs = [entities.select(F.col("value").alias("surrogate"))]
    assigned_dfs = []
    pending_df = entities
    for attempt in count():
        generated = make_arrow_text_udf(
            partial(_make_surrogate_generator, key, attempt), "surrogate string"
        )(F.col("value"), F.col("kind"))
        candidates_df = pending_df.select(
            "kind", "value", generated["surrogate"].alias("surrogate")
        )
        combined_df = candidates_df.unionByName(
            union_all(reserved_dfs).withColumns(
                {"kind": null_string, "value": null_string}
            )
        )
        checked_df = scratch.materialize(
            combined_df.withColumn("wins", is_accepted).dropna(subset="value")
        )
        assigned_dfs.append(checked_df.filter("wins").drop("wins"))
        reserved_dfs.append(assigned_dfs[-1].select("surrogate"))
        pending_df = checked_df.filter(~F.col("wins"))
        if pending_df.isEmpty():
            return union_all(assigned_dfs)


def replace_personal_data(
    documents: DataFrame,
    key: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace personal data with surrogates and add an ``entities`` column with their spans and kinds in the new text.

    Covers names, e-mail and IP addresses, phone, card, social security and bank account numbers, and secrets.
    A surrogate preserves the kind, gender, script, case and separators of each mention, and check digits remain
    valid. Entities map one-to-one to surrogates across the corpus, including partial name mentions. The result
    is deterministic for a given secret ``key`` and corpus.

    Texts that are null, empty or free of personal data are unchanged and have no entities. Long texts are
    scanned in full. Ids may be null or duplicated, and identical texts get identical results. An existing
    ``entities`` column is overwritten, and empty input produces empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    join_key = document_key(id_column, text_column)
    text = F.col(text_column)
    detect_udf = make_arrow_text_udf(
        lambda: _find_mentions, f"mentions array<struct<{_SPAN_FIELDS}, value string>>"
    )
    replace_udf = make_arrow_text_udf(
        lambda: _apply_replacements,
        f"text string, entities array<struct<{_SPAN_FIELDS}>>",
    )

    # Scratch tables holding real values are deleted on exit; only spans and surrogates persist after this block.
    with Scratch(documents.sparkSession) as scratch:
        detected_df = documents.select(
            join_key.alias("key"), detect_udf(text).alias("found")
        )
        mentions_df = scratch.materialize(
            detected_df.select("key", F.inline("found.mentions"))
        )
        surrogates_df = assign_surrogates(
            scratch.materialize(mentions_df.select("kind", "value").distinct()),
            key,
            scratch,
        )
        edit = F.struct("start", "stop", "kind", "surrogate")
        by_document = skew_join(mentions_df, surrogates_df, ["kind", "value"]).groupBy(
            "key"
        )
        edits_df = materialize(
            by_document.agg(F.sort_array(F.collect_set(edit)).alias("edits"))
        )

    def build_output_columns(replaced: Column) -> dict[str, Column]:
        return {
            text_column: F.coalesce(replaced["text"], text),
            "entities": replaced["entities"],
        }

    joined_df = with_joined_columns(
        documents, join_key, edits_df, lambda row: {"entities": row["edits"]}
    )
    return with_derived_columns(
        joined_df,
        replace_udf(F.when(F.col("entities").isNotNull(), text), F.col("entities")),
        build_output_columns,
    )
