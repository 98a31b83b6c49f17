"""Find long substrings repeated across a host's pages, with exact counts regardless of the number of shards.

1. Deduplicate pages by token stream, since identical streams are the same page fetched twice. Each distinct
   page is counted in the lowest shard that contains it.
2. Generate candidates. Each shard's suffix array reports the substrings whose local support is at least half
   the threshold ``share``. Unreported support sums to less than half the host-level threshold, so any frequent
   substring has at least the other half reported. Those substrings are the candidates, and there are at most
   2 / share times the mean page length of them.
3. Count the candidates in every shard, then replicate the totals back to every shard.

All steps reuse a single shuffle of the pages. Only hashes and counts are exchanged between shards.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    expand_row_indices,
    ngram_hashes,
    sizes_to_offsets,
    row_sums,
    flag_run_starts,
    word_hashes,
)
from tillhouse.llm.suffix_array import substring_support

_SHARDS_PER_ROW = 1024
_DIGEST_SCHEMA = "host string, shards bigint, shard bigint, digest bigint"
_SUPPORT_SCHEMA = (
    "host string, shards bigint, pages bigint, substring bigint, support bigint"
)


class TokenStreams:
    """The tags and words in the ``blocks`` of a batch of pages, flattened into one ``tokens`` array.

    ``bounds`` holds each page's block offset, ``offsets`` its token offset, and ``words`` each block's word count.
    """

    def __init__(self, pages: pa.Table):
        block_lists = pages["blocks"].combine_chunks()
        self.blocks = block_lists.flatten()
        self.bounds = sizes_to_offsets(pc.list_value_length(block_lists).to_numpy())
        interleave_order = np.arange(2 * len(self.blocks)).reshape(2, -1).T.ravel()
        parts = pa.concat_arrays(
            [self.blocks.field("tags"), self.blocks.field("text")]
        ).take(interleave_order)
        self.tokens, self._parts = word_hashes(parts)
        self.offsets, self.words = (
            self._parts[2 * self.bounds],
            np.diff(self._parts)[1::2],
        )

    def hashes_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of the ``length``-token substring at each start index."""
        substring_indices, positions = expand_row_indices(np.full(len(starts), length))
        hashes = ngram_hashes(
            self.tokens[starts[substring_indices] + positions], positions, length
        ).view(np.int64)
        return hashes[positions == length - 1]

    def occurrences(
        self, substring_hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash index, page index and last token index of each occurrence of the given substrings."""
        page_indices, positions = expand_row_indices(np.diff(self.offsets))
        hashes = ngram_hashes(self.tokens, positions, length).view(np.int64)
        substring_indices = (
            pc.index_in(hashes, pa.array(substring_hashes, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        ends = np.flatnonzero((substring_indices >= 0) & (positions + 1 >= length))
        return substring_indices[ends].astype(np.int64), page_indices[ends], ends

    def support(self, repeats: pa.Table, length: int) -> np.ndarray:
        """Return the maximum support of any repeat covering each token, given a shard's :func:`find_host_repeats` rows."""
        substring_indices, _, ends = self.occurrences(
            _get_repeats_field(repeats, "substring"), length
        )
        page_counts = _get_repeats_field(repeats, "support")[substring_indices]
        max_support = np.zeros(len(self.tokens), np.int64)
        for offset in range(length):
            max_support[ends - offset] = np.maximum(
                max_support[ends - offset], page_counts
            )
        return max_support

    def flagged_words(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged words in each block, given one flag per token."""
        return row_sums(flags, self._parts)[1::2]


def _get_repeats_field(facts: pa.Table, field: str) -> np.ndarray:
    return facts["repeats"].combine_chunks().flatten().field(field).to_numpy()


def _select_digests(shard: pa.Table) -> pa.Table:
    return shard.select(["host", "shards", "shard", "digest"]).drop_null()


def _build_deduplicated_streams(shard: pa.Table, facts: pa.Table) -> TokenStreams:
    """Build token streams from one page per digest assigned to this shard."""
    return TokenStreams(
        shard.take(
            pc.index_in(facts["digest"].drop_null(), shard["digest"].combine_chunks())
        )
    )


def _build_support_table(
    facts: pa.Table, substring_hashes: np.ndarray, support: np.ndarray
) -> pa.Table:
    host_stats = facts.filter(facts["pages"].is_valid()).select(
        ["host", "shards", "pages"]
    )
    rows = host_stats.take(np.zeros(len(substring_hashes), np.int64))
    return rows.append_column("substring", pa.array(substring_hashes)).append_column(
        "support", pa.array(support)
    )


def _find_candidate_substrings(
    shard: pa.Table, facts: pa.Table, length: int, share: float
) -> pa.Table:
    streams = _build_deduplicated_streams(shard, facts)
    starts, support = substring_support(streams.tokens, streams.offsets, length)
    may_repeat = support + shard["shards"][0].as_py() > 2
    is_frequent = may_repeat & (2 * support >= share * (len(streams.offsets) - 1))
    return _build_support_table(
        facts, streams.hashes_at(starts[is_frequent], length), support[is_frequent]
    )


def _count(shard: pa.Table, facts: pa.Table, length: int) -> pa.Table:
    candidates = _get_repeats_field(facts, "substring")
    candidate_indices, page_indices, _ = _build_deduplicated_streams(
        shard, facts
    ).occurrences(candidates, length)
    occurrence_keys = np.sort(candidate_indices * len(shard) + page_indices)
    matched_indices, support = np.unique(
        occurrence_keys[flag_run_starts(occurrence_keys)] // len(shard),
        return_counts=True,
    )
    return _build_support_table(facts, candidates[matched_indices], support)


def _replicate_to_shards(hosts_df: DataFrame) -> DataFrame:
    """Replicate each host row per ``shard``, exploding in two stages so no task writes all copies for a large host."""
    range_starts = F.sequence(F.lit(0), F.col("shards") - 1, F.lit(_SHARDS_PER_ROW))
    shards_in_range = F.sequence(
        "shard", F.least(F.col("shard") + _SHARDS_PER_ROW, "shards") - 1
    )
    ranges_df = hosts_df.withColumn("shard", F.explode(range_starts)).repartition(
        "host", "shard"
    )
    return ranges_df.withColumn("shard", F.explode(shards_in_range))


def _filter_by_min_support(support_df: DataFrame, share: float) -> DataFrame:
    """For each shard, list its host's substrings whose total support is at least ``share`` of the host's pages."""
    totals_df = support_df.groupBy("host", "shards", "pages", "substring").agg(
        F.sum("support").alias("support")
    )
    frequent_by_host = totals_df.filter(
        F.col("support") >= share * F.col("pages")
    ).groupBy("host", "shards", "pages")
    return _replicate_to_shards(
        frequent_by_host.agg(
            F.collect_list(F.struct("substring", "support")).alias("repeats")
        )
    )


def apply_per_shard(
    pages_df: DataFrame, facts: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup pages and ``facts`` by host and shard, and apply ``func`` to each shard that has pages."""

    def apply_if_nonempty(shard: pa.Table, shard_facts: pa.Table) -> pa.Table:
        return func(shard, shard_facts) if len(shard) else pa.table({})

    return (
        pages_df.groupBy("host", "shard")
        .cogroup(facts.groupBy("host", "shard"))
        .applyInArrow(apply_if_nonempty, schema)
    )


def find_host_repeats(pages_df: DataFrame, length: int, share: float) -> DataFrame:
    """Find the substrings that occur in at least ``share`` of each host's distinct pages.

    ``pages_df`` has one row per page: ``host``, the host's number of ``shards``, ``shard``, ``blocks`` and their
    ``digest``, which is null for a page without text. The result has one row per ``host`` and ``shard``, with the
    host's number of distinct ``pages`` and its ``repeats``. Each repeat holds the hash of a ``substring`` of
    ``length`` tokens and its ``support`` as a page count. Hosts without repeats are omitted.
    """
    digests_df = pages_df.groupBy("host", "shard").applyInArrow(
        _select_digests, _DIGEST_SCHEMA
    )
    distinct_digests_df = digests_df.groupBy("host", "shards", "digest").agg(
        F.min("shard").alias("shard")
    )
    page_counts_df = _replicate_to_shards(
        distinct_digests_df.groupBy("host", "shards").agg(
            F.count("shard").alias("pages")
        )
    )

    def compute_support(
        host_stats_df: DataFrame, func: Callable[..., pa.Table]
    ) -> DataFrame:
        return apply_per_shard(
            pages_df,
            distinct_digests_df.unionByName(host_stats_df, allowMissingColumns=True),
            func,
            _SUPPORT_SCHEMA,
        )

    candidates_df = _filter_by_min_support(
        compute_support(
            page_counts_df,
            partial(_find_candidate_substrings, length=length, share=share),
        ),
        share / 2,
    )
    return _filter_by_min_support(
        compute_support(candidates_df, partial(_count, length=length)), share
    )
