"""Suffix array construction and repeated substring detection for token streams."""

import numpy as np

from tillhouse.llm.arrays import expand_row_indices, flag_run_starts


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets in sorted order. Each prefix doubling round re-sorts only the tied suffixes."""
    num_tokens, prefix_length = len(tokens), 1
    order = np.argsort(tokens)
    unresolved = np.arange(num_tokens)
    is_group_start = flag_run_starts(tokens[order])
    ranks = np.zeros(num_tokens + 1, np.int64)
    while len(unresolved):
        ranks[order[unresolved]] = (
            np.maximum.accumulate(unresolved * is_group_start) + 1
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[unresolved]
        keys = (
            ranks[tied] * (num_tokens + 1)
            + ranks[np.minimum(tied + prefix_length, num_tokens)]
        )
        by_key = np.argsort(keys, kind="stable")
        order[unresolved], is_group_start, prefix_length = (
            tied[by_key],
            flag_run_starts(keys[by_key]),
            2 * prefix_length,
        )
    return order


def substring_support(
    tokens: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset per distinct substring of ``length`` tokens, and the number of streams containing it.

    The streams are concatenated in ``tokens``, and substrings never cross a stream boundary. Suffixes that share a
    prefix of this length are adjacent in the suffix array, so each such interval is one distinct substring. A longer
    repeat appears as a run of overlapping substrings.
    """
    lengths = np.diff(offsets)
    stream_ids, positions = expand_row_indices(lengths)
    order = build_suffix_array(tokens)
    order = order[(lengths[stream_ids] - positions >= length)[order]]
    duplicate_idx = np.arange(1, len(order))
    for step in reversed(range(length)):
        duplicate_idx = duplicate_idx[
            tokens[order[duplicate_idx] + step]
            == tokens[order[duplicate_idx - 1] + step]
        ]
    is_group_start = np.ones(len(order), bool)
    is_group_start[duplicate_idx] = False

    occurrences = np.sort(
        (np.cumsum(is_group_start) - 1) * len(lengths) + stream_ids[order]
    )
    return order[is_group_start], np.bincount(
        occurrences[flag_run_starts(occurrences)] // max(len(lengths), 1)
    )
