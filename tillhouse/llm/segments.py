"""Connected components of texts under an edit similarity threshold, using an exact pigeonhole segment filter.

A text that may be k edits from a shorter one contributes k + m disjoint segments. For each t < m, some segment i
(0-based) is unedited and has i - t edits before it. The shorter text therefore contains m of them, each shifted by at
most i positions from the start and k + m - 1 - i from the end (based on Li et al., 2011). The segments are indexed,
and every substring of the same width is looked up. Unrelated texts often share one segment, but rarely the required
m (the quorum). None of the filters produce false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    expand_row_indices,
    mix64,
    sizes_to_offsets,
    row_sums,
    flag_run_starts,
    utf8_bytes,
    slice_by_weight,
)
from tillhouse.llm.edit_distance import EditDistanceComparator
from tillhouse.llm.linking import union_find

_STEP_SIZE = 1 << 17
_CHARACTERS_PER_PASS = 12 << 20
_MATCHES_PER_COUNT = 4 << 20
_PAIRS_PER_STEP, _PAIRS_IN_A_CROWD = 4096, 128
_NARROWEST_ZONE, _CHARACTERS_PER_ZONE = 4, 1 << 14
# A probe that hits more index entries per character than this is treated as part of a dense cluster ("crowd").
_ENTRIES_PER_CHARACTER = 16
_MIN_QUORUM_WIDTH = 8
_HASH_MULTIPLIERS = mix64(np.arange(1, 33)).astype(np.uint32) | 1
_ZONE_KEY_STRIDE = np.uint32(0x6659FD93)
_ALL_FOUR_FLAGS_SET = 0x01010101
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))


class _Hits(NamedTuple):
    """Probe substrings with their :func:`_match_bounds` and the range of index entries left to scan for each."""

    rows: np.ndarray
    marks: np.ndarray
    at: np.ndarray
    ends: np.ndarray

    def only(self, selection: np.ndarray | slice) -> "_Hits":
        return _Hits(*(values[selection] for values in self))


def max_edit_distance(
    length: int | np.ndarray, similarity: Fraction
) -> int | np.ndarray:
    """Return the maximum edit distance allowed between a text of this length and one of equal or shorter length."""
    return (
        length
        * (similarity.denominator - similarity.numerator)
        // similarity.denominator
    )


def _letters(texts: pa.Array) -> np.ndarray:
    """Return the last UTF-8 byte of each character. Collisions only add false positives to the filters."""
    data = utf8_bytes(texts)[0]
    # Set the middle bytes of 3- and 4-byte characters to 0xFF so that they are removed along with the lead bytes.
    if len(lead_positions := np.flatnonzero(data >= 0xE0)):
        data = data.copy()
        data[lead_positions + 1] = data[
            lead_positions + 1 + (data[lead_positions] >= 0xF0)
        ] = 0xFF
    return np.frombuffer(data.tobytes().translate(None, _UTF8_LEAD_BYTES), np.uint8)


def _hash_substrings(chars: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``width`` characters at each position. Only the high bits are well mixed."""
    hashed_width = 4 if width >= 4 else 1
    padded = np.concatenate([chars, np.zeros(4, np.uint8)])
    hashes = np.ndarray(len(chars), f"u{hashed_width}", padded, strides=1).astype(
        np.uint32
    )
    hashes *= _HASH_MULTIPLIERS[0]
    while step := min(hashed_width, width - hashed_width):
        hashes[:-step] += hashes[step:] * _HASH_MULTIPLIERS[hashed_width.bit_length()]
        hashed_width += step
    return hashes


def _hash_segments(texts: pa.Array, lengths: np.ndarray, width: int) -> np.ndarray:
    """Split each text into disjoint segments of ``width`` characters and return their hashes."""
    sizes = lengths // width
    base_offsets = sizes_to_offsets(lengths) - sizes_to_offsets(sizes) * width
    return _hash_substrings(_letters(texts), width).take(
        base_offsets[:-1].repeat(sizes) + np.arange(sizes.sum()) * width
    )


def _high_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> (32 - bits)


def _split_high_low(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 0xFFFFFFFF


def _match_bounds(
    lengths: np.ndarray | int, positions: np.ndarray | int, dtype: np.dtype
) -> np.ndarray:
    """Return the four values checked against an entry's upper bounds: length, -position, remaining and -remaining."""
    return np.stack(
        np.broadcast_arrays(
            lengths, -positions, lengths - positions, positions - lengths
        ),
        axis=1,
        dtype=dtype,
    )


def _zone_starts(lengths: np.ndarray, width: int) -> list[int]:
    """Partition character positions into zones that widen with the maximum distance a segment can shift."""
    starts = [0]
    mean_length = int(lengths.mean())
    max_length = int(lengths.max())
    min_zone_width = max(
        _NARROWEST_ZONE, min(_CHARACTERS_PER_ZONE // len(lengths), int(lengths.min()))
    )
    while (position := starts[-1]) < max_length:
        starts.append(
            min(
                position
                + max(
                    min_zone_width,
                    min(4 * position, max(position, mean_length)) // (2 * width),
                ),
                max_length,
            )
        )
    return starts


def _build_postings(keys: np.ndarray, text_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (key, text id) postings sorted by key, with each one's first position and a duplicate flag.

    Each text's positions must be contiguous. Deduplicating keeps a repetitive text from bloating a posting list.
    """
    keys, order = _split_high_low(
        np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    )
    text_ids = text_ids.take(order)
    is_first = flag_run_starts(keys) | flag_run_starts(text_ids)
    return (
        keys[is_first],
        text_ids[is_first],
        order[is_first],
        ~np.roll(is_first, -1)[is_first],
    )


class _Profiles:
    """Lazily computed histograms of hashed character bigrams for a subset of the texts."""

    def __init__(
        self,
        texts: pa.Array,
        lengths: np.ndarray,
        members: np.ndarray,
        mean_length: int,
    ):
        self._texts = texts
        self._lengths = lengths[members]
        self._members = members
        self._bits = min(mean_length.bit_length(), 9)
        self._counts = np.zeros(
            (len(members), 1 << self._bits),
            np.uint8 if mean_length < 1024 else np.uint16,
        )
        self._known = np.zeros(len(members), bool)

    def _count(self, rows: np.ndarray) -> None:
        uncached = np.sort(rows[~self._known[rows]])
        uncached = uncached[flag_run_starts(uncached)]
        for batch_rows in (
            uncached[batch]
            for batch in slice_by_weight(
                self._lengths[uncached] + (1 << self._bits), _STEP_SIZE
            )
        ):
            bins = np.repeat(
                np.arange(len(batch_rows)) << self._bits, self._lengths[batch_rows]
            )
            bins += _high_bits(
                _hash_substrings(
                    _letters(self._texts.take(self._members[batch_rows])), 2
                ),
                self._bits,
            )
            bins[np.cumsum(self._lengths[batch_rows]) - 1] = (
                len(batch_rows) << self._bits
            )
            counts = np.minimum(
                np.bincount(bins)[:-1], np.iinfo(self._counts.dtype).max
            )
            self._counts[batch_rows], self._known[batch_rows] = (
                counts.reshape(len(batch_rows), -1),
                True,
            )

    def missing(
        self, rows: np.ndarray, other: "_Profiles", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on how many of each text's bigrams are missing from its counterpart in ``other``."""
        self._count(rows)
        other._count(other_rows)
        missing = np.zeros(len(rows), np.int32)
        batch_size = 2 * _STEP_SIZE >> self._bits
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            counts = self._counts.take(rows[batch], axis=0)
            counts -= np.minimum(counts, other._counts.take(other_rows[batch], axis=0))
            # Overflow underestimates the sum, which can only cause a false positive.
            missing[batch] = counts.sum(axis=1, dtype=f"u{2 * counts.itemsize}")
        return missing


class _SegmentIndex:
    """Inverted index over the ``members`` texts, which share one segment width, keyed by zone and segment hash.

    Each zone has its own key range, so its slice of every table is small enough to stay in the CPU cache.
    """

    def __init__(
        self,
        texts: pa.Array,
        lengths: np.ndarray,
        max_edits: np.ndarray,
        members: np.ndarray,
        width: int,
    ):
        self._texts = texts
        self._lengths = lengths
        self._limits = max_edits
        self._width = width
        self._piece_width = max(1, 2 * width // 3)
        # A quarter of a text's spare segments raise its quorum. The rest allow dropping its most frequent segments.
        num_spare = lengths // width - max_edits - 1
        self._quorums = 1 + (num_spare + 3) // 4
        self._least_quorum = self._quorums[members].min()
        self._waiting = np.zeros((0, 2), np.int64)
        self._patience = _PAIRS_IN_A_CROWD
        self._run_ends = None
        self._usual_length = int(lengths[members].mean())
        self._profiles = _Profiles(texts, lengths, members, self._usual_length)
        self._profile_rows = np.zeros(len(texts), np.int32)
        self._profile_rows[members] = np.arange(len(members))
        self._mark_type = np.min_scalar_type(-2 * lengths[members].max() - 1)
        self._anywhere = np.iinfo(self._mark_type).max
        self._zone_starts = _zone_starts(lengths[members], width)
        zone_widths = np.diff(self._zone_starts)
        self._zones = np.arange(
            len(zone_widths), dtype=np.min_scalar_type(len(zone_widths))
        ).repeat(zone_widths)

        batches = [
            members[batch] for batch in slice_by_weight(lengths[members], _STEP_SIZE)
        ]
        segments = [
            _hash_segments(texts.take(batch), lengths[batch], width)
            for batch in batches
        ]
        bits = min(sum(map(len, segments)).bit_length(), 20)
        counts = (
            np.bincount(_high_bits(np.concatenate(segments), bits))
            .clip(max=65535)
            .astype(np.uint16)
        )
        selected = (
            self._rarest(batch, hashes, counts.take(_high_bits(hashes, bits)))
            for batch, hashes in zip(batches, segments)
        )
        first_zone, last_zone, *segments = map(np.concatenate, zip(*selected))
        rows_by_zone = (
            np.flatnonzero((first_zone <= zone) & (zone <= last_zone))
            for zone in range(len(zone_widths))
        )
        tables = list(
            zip(
                *(
                    self._tables(*(column.take(rows, axis=0) for column in segments))
                    for rows in rows_by_zone
                )
            )
        )
        segments.clear()
        sizes = 8 * np.array([len(bitmap) for bitmap in tables[0]])
        self._first_keys = sizes_to_offsets(sizes)
        self._shifts = (32 - np.log2(sizes)).astype(np.uint32)
        self._present, counts, self._owners, self._entries = (
            np.concatenate(tables.pop(0)) for _ in range(4)
        )
        self._slots = np.zeros(len(counts) + 1, np.int32)
        np.cumsum(counts, dtype=np.int32, out=self._slots[1:])

    def _rarest(
        self, members: np.ndarray, segments: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first zone, last zone, hash, text id and upper bounds of each text's k + m rarest segments."""
        lengths = self._lengths[members]
        num_required = self._limits[members] + self._quorums[members]
        rows, ordinals = expand_row_indices(lengths // self._width)
        by_rarity = (
            np.sort((rows << 16 | counts) << 30 | np.arange(len(rows))) & (1 << 30) - 1
        )
        is_selected = np.ones(len(rows), bool)
        is_selected[by_rarity[ordinals >= num_required[rows]]] = False
        positions = ordinals[is_selected] * self._width
        num_before = expand_row_indices(num_required)[1]
        num_after = num_required.repeat(num_required) - 1 - num_before
        lengths = lengths.repeat(num_required)
        zones = (
            self._zones[positions - num_before],
            self._zones[positions + np.minimum(num_before, num_after)],
        )
        remaining = lengths - positions
        highest = np.stack(
            [
                lengths,
                num_before - positions,
                num_after + remaining,
                num_after - remaining,
            ],
            axis=1,
            dtype=self._mark_type,
        )
        return (
            *zones,
            segments[is_selected],
            members.astype(np.int32).repeat(num_required),
            highest,
        )

    def _tables(
        self, segments: np.ndarray, text_ids: np.ndarray, highest: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build one zone's hash table: each slot's key bitmap and size, then each entry's text id and upper bounds."""
        bits = min(len(segments).bit_length(), 28)
        keys, text_ids, order, has_duplicates = _build_postings(
            _high_bits(segments, bits + 3), text_ids
        )
        entries = highest.take(order, axis=0)
        entries[np.flatnonzero(has_duplicates), 1:] = self._anywhere
        # Three extra bits per key reject most hash collisions on an occupied slot.
        bitmap = np.zeros(8 << bits, bool)
        bitmap[keys] = True
        counts = np.bincount(keys >> 3, minlength=1 << bits).astype(np.int32)
        return np.packbits(bitmap, bitorder="little"), counts, text_ids, entries

    def _like_pieces(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Return a mask of the indexed texts that may be similar to their ``shorter`` counterparts.

        An edit changes at most one piece (a disjoint q-gram). If more than k pieces are not found near their position
        in the other text, the pair can be pruned without computing the edit distance.
        """
        lengths = self._lengths
        max_edits = self._limits
        width = self._piece_width
        probes, probe_rows = np.unique(shorter, return_inverse=True)
        hashes = _hash_substrings(_letters(self._texts.take(probes)), width)
        # A probe's bins are at least as wide as any paired text's edit limit, so a piece is in one of two adjacent bins.
        bin_widths = np.ones(len(probes), np.int64)
        np.maximum.at(bin_widths, probe_rows, max_edits[longer])
        bin_counts = lengths[probes] // bin_widths + 2
        bits = min(len(hashes).bit_length() + 4, 32)
        bin_offsets, (rows, ordinals) = sizes_to_offsets(
            bin_counts
        ), expand_row_indices(bin_counts)
        chars_per_bin = np.clip(
            lengths[probes][rows] - ordinals * bin_widths[rows], 0, bin_widths[rows]
        )
        hashes += (np.arange(len(rows), dtype=np.uint32) * _ZONE_KEY_STRIDE).repeat(
            chars_per_bin
        )
        seen = np.zeros(1 << bits, bool)
        seen[_high_bits(hashes, bits)] = seen[
            _high_bits(hashes - _ZONE_KEY_STRIDE, bits)
        ] = True

        def passes_count_filter(
            longer: np.ndarray, probe_rows: np.ndarray
        ) -> np.ndarray:
            text_ids, inverse = np.unique(longer, return_inverse=True)
            pieces = _hash_segments(
                self._texts.take(text_ids), lengths[text_ids], width
            )
            sizes = lengths[text_ids] // width
            pair_idx, piece_idx = expand_row_indices(sizes[inverse])
            max_deletions = (
                max_edits[longer] + lengths[longer] - lengths[probes[probe_rows]]
            ) // 2
            bins = (
                bin_offsets[probe_rows][pair_idx]
                + np.maximum(piece_idx * width - max_deletions[pair_idx], 0)
                // bin_widths[probe_rows][pair_idx]
            )
            lookup_keys = (
                pieces[sizes_to_offsets(sizes)[inverse][pair_idx] + piece_idx]
                + bins.astype(np.uint32) * _ZONE_KEY_STRIDE
            )
            return (
                row_sums(
                    ~seen.take(_high_bits(lookup_keys, bits)),
                    sizes_to_offsets(sizes[inverse]),
                )
                <= max_edits[longer]
            )

        batches = slice_by_weight(lengths[longer], _STEP_SIZE)
        return np.concatenate(
            [passes_count_filter(longer[batch], probe_rows[batch]) for batch in batches]
        )

    def _like_profiles(
        self, pairs: np.ndarray, probes: np.ndarray, profiles: _Profiles
    ) -> np.ndarray:
        """Return the pairs that pass the bigram count filter. An edit destroys at most two bigrams."""
        probe_rows, longer = _split_high_low(pairs)
        return pairs[
            self._profiles.missing(self._profile_rows[longer], profiles, probe_rows)
            <= 2 * self._limits[longer]
        ]

    def _queue(self, pairs: np.ndarray, probes: np.ndarray, roots: np.ndarray) -> None:
        """Queue the unconnected pairs that pass :meth:`_like_pieces` for verification by :meth:`settle`."""
        probe_rows, longer = _split_high_low(pairs)
        pairs = np.stack([longer, probes[probe_rows]], axis=1)[np.argsort(longer)]
        unconnected = pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]
        if len(unconnected):
            self._waiting = np.concatenate(
                [self._waiting, unconnected[self._like_pieces(*unconnected.T)]]
            )

    def settle(self, roots: np.ndarray) -> np.ndarray:
        """Verify the queued pairs and union the similar ones. Pairs are queued as edit distances are cheaper in bulk."""
        pairs, self._waiting = self._waiting, self._waiting[:0]
        # Pairs in a dense cluster share their texts, so they all fit in one batch.
        fits_one_batch = self._lengths[np.unique(pairs)].sum() <= 32 * _STEP_SIZE
        num_similar = 0
        for batch in (
            [slice(None)]
            if fits_one_batch
            else slice_by_weight(self._lengths[pairs[:, 0]], 16 * _STEP_SIZE)
        ):
            unconnected = pairs[batch][roots[pairs[batch, 0]] != roots[pairs[batch, 1]]]
            if len(unconnected):
                text_ids, inverse = np.unique(unconnected.ravel(), return_inverse=True)
                comparator = EditDistanceComparator(self._texts.take(text_ids))
                if (
                    is_similar := comparator.within(
                        inverse[::2], inverse[1::2], self._limits[unconnected[:, 0]]
                    )
                ).any():
                    roots, self._run_ends, num_similar = (
                        union_find(roots, *unconnected[is_similar].T),
                        None,
                        num_similar + is_similar.sum(),
                    )
        # Flushing the queue early only saves work when most pairs are similar.
        self._patience = (
            _PAIRS_IN_A_CROWD
            if 2 * num_similar > len(pairs)
            else min(2 * len(pairs), 4 * _PAIRS_PER_STEP)
        )
        return roots

    def _past_own(
        self, at: np.ndarray, probe_roots: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Advance each index cursor past a run of entries that are already in its probe's component."""
        if self._run_ends is None:
            bounds = np.append(
                np.flatnonzero(flag_run_starts(roots[self._owners])), len(self._owners)
            )
            self._run_ends = np.repeat(bounds[1:].astype(np.int32), np.diff(bounds))
        return np.where(roots[self._owners[at]] == probe_roots, self._run_ends[at], at)

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the keys that may be in the index, and the start and end offsets of their entries."""
        slots = keys >> 3
        found = np.flatnonzero(
            (self._present.take(slots) >> (keys.astype(np.uint8) & 7) & 1).view(bool)
        )
        slots = slots.take(found)
        return found, self._slots.take(slots), self._slots[1:].take(slots)

    def _hits_by_zone(self, probes: np.ndarray) -> Iterator[_Hits]:
        """Yield all hits for the probes in bounded batches. A hit that runs past the end of its text is harmless."""
        lengths = self._lengths[probes]
        width = self._width
        max_length = self._zone_starts[-1]
        batches = (
            _letters(self._texts.take(probes[batch]))
            for batch in slice_by_weight(lengths, 4 * _STEP_SIZE)
        )
        chars = np.concatenate([*batches, np.zeros(max_length + width, np.uint8)])
        offsets = sizes_to_offsets(lengths)[:-1]
        row_bounds = _match_bounds(lengths, 0, self._mark_type)
        for zone, (start, stop) in enumerate(pairwise(self._zone_starts)):
            positions = np.arange(start, stop)
            batch_size = _STEP_SIZE // (2 * (stop - start)) + 1
            windows = sliding_window_view(chars[start:], len(positions) + width - 1)
            position_bounds = _match_bounds(0, positions, self._mark_type)
            for first_row in range(
                np.searchsorted(lengths, start + width), len(probes), batch_size
            ):
                zone_chars = windows[offsets[first_row : first_row + batch_size]]
                hashes = (
                    _hash_substrings(zone_chars.ravel(), width) >> self._shifts[zone]
                ).reshape(zone_chars.shape)
                keys = hashes[:, : len(positions)].astype(np.int64).ravel()
                keys += self._first_keys[zone]
                found, at, ends = self._look_up(keys)
                rows = found // len(positions)
                bounds = row_bounds[first_row:].take(
                    rows, axis=0
                ) + position_bounds.take(found - rows * len(positions), axis=0)
                yield _Hits(rows + first_row, bounds, at, ends)

    def _distinct_hits(self, probes: np.ndarray) -> _Hits:
        """Return the hits deduplicated by probe and slot."""
        rows, positions = expand_row_indices(self._lengths[probes])
        hashes = _hash_substrings(_letters(self._texts.take(probes)), self._width)
        zones = self._zones[positions]
        found, at, ends = self._look_up(
            (hashes >> self._shifts[zones]) + self._first_keys[zones]
        )
        _, rows, order, has_duplicates = _build_postings(at, rows[found])
        bounds = _match_bounds(
            self._lengths[probes][rows], positions[found[order]], self._mark_type
        )
        bounds[has_duplicates, 1:] = -self._anywhere
        return _Hits(rows, bounds, at[order], ends[order])

    def _matches(
        self, hits: _Hits, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a text pair for each entry whose bounds a hit satisfies, and whether that entry has duplicates.

        Each pair is packed into one integer: the probe row in the high 32 bits and the indexed text id in the low 32.
        """
        offsets = sizes_to_offsets(hits.ends - hits.at)
        hit_idx = np.cumsum(np.bincount(offsets[1:])[:-1])
        at = (hits.at - offsets[:-1]).take(hit_idx)
        at += np.arange(len(hit_idx))
        entries = self._entries.take(at, axis=0)
        in_bounds = np.flatnonzero(
            (hits.marks.take(hit_idx, axis=0) <= entries).view(np.uint32)
            == _ALL_FOUR_FLAGS_SET
        )
        longer = self._owners.take(at.take(in_bounds))
        rows = hits.rows.take(hit_idx.take(in_bounds))
        non_self = np.flatnonzero(longer != probes.take(rows))
        return (rows << 32 | longer).take(non_self), entries.take(
            in_bounds.take(non_self), axis=0
        )[:, 1] == self._anywhere

    def _open_pairs(
        self, pairs: np.ndarray, probes: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Deduplicate the sorted pairs and keep those that are unconnected and pass the length filter."""
        probe_rows, longer = _split_high_low(pairs := pairs[flag_run_starts(pairs)])
        length_diff = self._lengths[longer] - self._lengths[probes[probe_rows]]
        return pairs[
            (length_diff <= self._limits[longer])
            & (roots[longer] != roots[probes[probe_rows]])
        ]

    def _with_quorum(self, matches: np.ndarray) -> np.ndarray:
        """Return the pairs in the sorted ``matches`` whose count reaches their indexed text's quorum."""
        shifted = matches[self._least_quorum - 1 :]
        run_starts = np.flatnonzero(
            (matches[: len(shifted)] == shifted)
            & flag_run_starts(matches[: len(shifted)])
        )
        pairs = matches.take(run_starts)
        return pairs[
            matches.take(
                run_starts + self._quorums.take(_split_high_low(pairs)[1]) - 1,
                mode="clip",
            )
            == pairs
        ]

    def _candidates(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the sorted pairs that may share a quorum of segments, and the probes deferred as dense clusters.

        Return None if multiple probes together produce more matches than can be buffered for counting.
        """
        budget = np.minimum(
            _ENTRIES_PER_CHARACTER * self._lengths[probes], _MATCHES_PER_COUNT
        )
        matches = np.empty(min(budget.sum(), _MATCHES_PER_COUNT), np.int64)
        quorum_exempt = []
        num_matches = 0
        for hits in self._hits_by_zone(probes):
            sizes = (hits.ends - hits.at).astype(np.int64)
            np.subtract.at(budget, hits.rows, sizes)
            if not (within_budget := budget.take(hits.rows) >= 0).all():
                hits = hits.only(np.flatnonzero(within_budget))
                sizes = sizes[within_budget]
            for batch in (
                slice_by_weight(sizes, _STEP_SIZE)
                if sizes.sum() > 2 * _STEP_SIZE
                else [slice(None)]
            ):
                pairs, has_duplicates = self._matches(hits.only(batch), probes)
                if num_matches + len(pairs) > len(matches):
                    return None
                matches[num_matches : num_matches + len(pairs)] = pairs
                num_matches = num_matches + len(pairs)
                pairs = np.sort(pairs[has_duplicates])
                quorum_exempt.append(pairs[flag_run_starts(pairs)])
        matches[:num_matches].sort()
        pairs = np.concatenate(
            [self._with_quorum(matches[:num_matches]), *quorum_exempt]
        )
        return (
            np.sort(pairs[budget[_split_high_low(pairs)[0]] >= 0]),
            probes[budget < 0],
        )

    def _connect_crowd(self, probes: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Like :meth:`connect`, for probes with too many hits to count. One shared segment makes a candidate pair."""
        hits = self._distinct_hits(probes)
        stride = 1
        seen_pairs = np.zeros(0, np.int64)
        profiles = _Profiles(self._texts, self._lengths, probes, self._usual_length)
        while len(hits.at):
            rows, _, at, ends = hits
            # Scan a dense cluster of near-duplicates incrementally, skipping entries that are already connected.
            if is_dense := (ends - at).sum() > len(self._entries):
                at = np.minimum(self._past_own(at, roots[probes][rows], roots), ends)
            max_stride = 4 * _STEP_SIZE // len(at) + 1
            scan_ends = np.minimum(
                ends, at + (min(stride, max_stride) if is_dense else max_stride)
            )
            pairs = np.sort(
                self._matches(hits._replace(at=at, ends=scan_ends), probes)[0]
            )
            pairs = self._like_profiles(
                self._open_pairs(pairs, probes, roots), probes, profiles
            )
            self._queue(
                pairs := np.setdiff1d(pairs, seen_pairs, assume_unique=True),
                probes,
                roots,
            )
            if len(self._waiting) >= (self._patience if is_dense else _PAIRS_PER_STEP):
                roots = self.settle(roots)
            stride = min(2 * stride, _STEP_SIZE)
            seen_pairs = np.append(seen_pairs, pairs)[-_STEP_SIZE:]
            hits = hits._replace(at=scan_ends).only(np.flatnonzero(scan_ends < ends))
        return roots

    def connect(self, probes: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Match the ``probes``, which must be sorted by length, against all potentially similar indexed texts.

        Some pairs remain queued until :meth:`settle` is called.
        """
        if (result := self._candidates(probes)) is None:
            shorter, longer = np.array_split(probes, 2)
            return self.connect(longer, self.connect(shorter, roots))
        candidates, dense_probes = result
        candidates = candidates[flag_run_starts(candidates)]
        profiles = _Profiles(self._texts, self._lengths, probes, self._usual_length)
        for start in range(0, len(candidates), _STEP_SIZE):
            pairs = self._open_pairs(
                candidates[start : start + _STEP_SIZE], probes, roots
            )
            rows = _split_high_low(
                pairs := self._like_profiles(pairs, probes, profiles)
            )[0]
            # Pairs with the same probe share most of the memory needed to compare their pieces.
            for batch in slice_by_weight(
                self._lengths[probes[rows]] * np.where(flag_run_starts(rows), 16, 1),
                16 * _STEP_SIZE,
            ):
                self._queue(pairs[batch], probes, roots)
                if len(self._waiting) >= _PAIRS_PER_STEP:
                    roots = self.settle(roots)
        for batch in slice_by_weight(self._lengths[dense_probes], _STEP_SIZE):
            roots = self._connect_crowd(dense_probes[batch], roots)
        return roots


def _segment_widths(lengths: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return the largest width that gives each text k + 1 segments, or one less if that allows a quorum of two."""
    widest = lengths // (max_edit_distance(lengths, similarity) + 1)
    narrower = (lengths / (lengths * float(1 - similarity) + 2)).astype(np.int64)
    return np.where(
        (narrower == widest - 1) & (narrower >= _MIN_QUORUM_WIDTH), narrower, widest
    )


def find_similarity_roots(
    texts: pa.Array, is_indexed: np.ndarray, is_probe: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return the lowest index in each text's connected component.

    A text flagged in ``is_indexed`` is linked to each ``is_probe`` text of equal or shorter length that is within its
    :func:`max_edit_distance`. All texts must be non-empty.
    """
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    max_edits = max_edit_distance(lengths, similarity)
    roots = np.arange(len(texts))
    widths = _segment_widths(lengths, similarity)
    by_length = np.argsort(lengths, kind="stable")
    for width in np.unique(widths[is_indexed]).tolist():
        members = by_length[(is_indexed & (widths == width))[by_length]]
        in_length_range = (lengths >= (lengths - max_edits)[members].min()) & (
            lengths <= lengths[members].max()
        )
        probes = by_length[(is_probe & in_length_range)[by_length]]
        index = _SegmentIndex(texts, lengths, max_edits, members, width)
        for batch in slice_by_weight(lengths[probes], _CHARACTERS_PER_PASS):
            roots = index.connect(probes[batch], roots)
        roots = index.settle(roots)
    return roots
