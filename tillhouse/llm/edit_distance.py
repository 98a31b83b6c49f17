"""Bounded Levenshtein distance, vectorized over many pairs.

The diagonal method (Ukkonen, 1985) tracks the furthest point reachable on each diagonal of the DP matrix with
0, 1, 2 ... edits. The cost per pair is its length plus its squared distance, rather than its squared length.
Distant pairs fall back to the bit-parallel algorithm (Myers, 1999), which computes 64 rows of many matrices at
a time, or the whole band of a single matrix when the pairs are few or long.
"""

from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import code_points, wrap_texts, slice_by_weight

_MAX_STEP_WIDTH = 256
_CELLS_PER_STEP = 1 << 18
_SENTINEL_CODE_POINT = 0x110000
_UNREACHED = -(1 << 40)
_STRIP_ROWS = 64
# Fixed overhead of computing one column of a strip, expressed as an equivalent number of pairs.
_COLUMN_OVERHEAD = 512
_COLUMNS_PER_CELL = 32
# Fixed overhead of computing one column of a single pair's band, expressed as an equivalent number of strips.
_BAND_OVERHEAD = 32
_BAND_COLUMNS = 256


def _common_prefix_lengths(
    codes: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, comparing progressively wider windows."""
    lengths = np.zeros(len(left_pos), np.int64)
    active = np.flatnonzero(codes[left_pos] == codes[right_pos])
    width = 4
    while len(active):
        windows = sliding_window_view(codes, width)
        matched = lengths[active]
        mismatches = (
            windows[left_pos[active] + matched] != windows[right_pos[active] + matched]
        )
        finished = mismatches.any(axis=1)
        lengths[active] += np.where(finished, mismatches.argmax(axis=1), width)
        active = active[~finished]
        width = max(
            4,
            min(4 * width, _MAX_STEP_WIDTH, 16 * _CELLS_PER_STEP // (len(active) + 1)),
        )
    return lengths


def _fill_strip(
    matches: np.ndarray, pos_deltas: np.ndarray, neg_deltas: np.ndarray
) -> None:
    """Propagate the horizontal deltas from the top of a DP matrix strip to its bottom, in place.

    All three arrays have one value per column and pair. Each bit of a match mask represents one row of the strip.
    """
    # Myers' notation: pv/mv are the +1/-1 vertical deltas, and ph/mh are the +1/-1 horizontal deltas.
    pv = ~np.zeros_like(matches[0])
    mv = np.zeros_like(matches[0])
    for match, pos_delta, neg_delta in zip(matches, pos_deltas, neg_deltas):
        xv = match | mv
        match_with_carry = match | neg_delta
        xh = (((match_with_carry & pv) + pv) ^ pv) | match_with_carry
        ph, mh = mv | ~(xh | pv), pv & xh
        ph_shifted = (ph + ph) | pos_delta
        mh_shifted = (mh + mh) | neg_delta
        np.right_shift(ph, _STRIP_ROWS - 1, out=pos_delta)
        np.right_shift(mh, _STRIP_ROWS - 1, out=neg_delta)
        pv = mh_shifted | ~(xv | ph_shifted)
        mv = ph_shifted & xv


def _sum_vertical_deltas(pv: int, mv: int, n_rows: int) -> int:
    """Sum the +1 (``pv``) and -1 (``mv``) vertical deltas over the first ``n_rows`` of a DP matrix column."""
    mask = (1 << n_rows) - 1
    return (pv & mask).bit_count() - (mv & mask).bit_count()


def _within_banded_distance(
    longer: np.ndarray, shorter: np.ndarray, limit: int
) -> bool:
    """Check whether two texts are within ``limit`` edits. Two bit vectors hold a band column's vertical deltas."""
    length_diff = len(longer) - len(shorter)
    pv = mv = top = bottom = corner = 0
    for start in range(0, len(shorter), _BAND_COLUMNS):
        symbols, columns = np.unique(
            shorter[start : start + _BAND_COLUMNS], return_inverse=True
        )
        stop = start + len(columns)
        shift = max(start - (limit - length_diff) // 2, 0) - top
        corner = corner + _sum_vertical_deltas(pv, mv, shift) + len(columns)
        top = top + shift
        overlap_mask = (1 << bottom - top) - 1
        bottom = min(stop + (limit + length_diff) // 2, len(longer))
        band_mask = (1 << bottom - top) - 1
        pv = (pv >> shift & overlap_mask) | (band_mask ^ overlap_mask)
        mv = mv >> shift & overlap_mask
        packed = np.packbits(
            longer[top:bottom] == symbols[:, None], axis=1, bitorder="little"
        )
        matches = [int.from_bytes(bits.tobytes(), "little") for bits in packed]
        for column in columns.tolist():
            match = matches[column] | mv
            diag_zero = (((match & pv) + pv) ^ pv) | match
            ph = (mv | (band_mask ^ (diag_zero | pv))) << 1 | 1
            pv = (pv & diag_zero) << 1 | (band_mask ^ (diag_zero | ph))
            mv = ph & diag_zero
        if corner + _sum_vertical_deltas(pv, mv, stop + length_diff - top) > limit:
            return False
    return True


class EditDistanceComparator:
    """Compares pairs of texts from one array by character-level edit distance."""

    def __init__(self, texts: pa.Array):
        codes, offsets = code_points(wrap_texts(texts, "", " "))
        self._starts = offsets[:-1] + _MAX_STEP_WIDTH
        self.lengths = np.diff(offsets) - 1
        self._codes = np.pad(
            codes, _MAX_STEP_WIDTH, constant_values=_SENTINEL_CODE_POINT
        )
        # Terminate each text with a unique sentinel so that matches cannot run past its end.
        self._codes[self._starts + self.lengths] = (
            _SENTINEL_CODE_POINT + 1 + np.arange(len(texts))
        )
        self._backwards = self._codes[::-1].copy()

    @cached_property
    def _letters(self) -> np.ndarray:
        """Dense character ids starting at 2. Ids 0 and 1 are reserved for padding before and after a text."""
        codes = np.where(self._codes < _SENTINEL_CODE_POINT, self._codes, 0)
        return (np.cumsum(np.bincount(codes) > 0, dtype=np.int32) + 1)[codes]

    def within(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs within their edit distance limit. The two indices of a pair must differ."""
        is_within = np.zeros(len(left), bool)
        candidates = np.flatnonzero(
            np.abs(self.lengths[left] - self.lengths[right]) <= limits
        )
        bucket_ids = np.log2(limits[candidates] + _STRIP_ROWS).astype(int)
        for bucket in (
            candidates[bucket_ids == bucket_id] for bucket_id in np.unique(bucket_ids)
        ):
            for chunk in slice_by_weight(limits[bucket] + 1, _CELLS_PER_STEP):
                pairs = bucket[chunk]
                is_within[pairs] = self._search(
                    left[pairs], right[pairs], limits[pairs]
                )
        return is_within

    def _middles(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's starts and lengths after trimming the common prefix and suffix, longer text first."""
        pairs = np.where(
            self.lengths[left] >= self.lengths[right], [left, right], [right, left]
        )
        starts = self._starts[pairs]
        lengths = self.lengths[pairs]
        prefix_len = _common_prefix_lengths(self._codes, *starts)
        suffix_len = _common_prefix_lengths(
            self._backwards, *(len(self._codes) - starts - lengths)
        )
        return starts + prefix_len, lengths - np.minimum(
            prefix_len + suffix_len, lengths[1]
        )

    def _search(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        starts, lengths = self._middles(left, right)
        is_within = lengths[0] <= limits
        active = np.flatnonzero(~is_within)
        furthest = np.zeros((len(active), 1), np.int64)
        for edits in count():
            left_idx = left[active, None]
            right_idx = right[active, None]
            diagonals = np.arange(-edits, edits + 1)
            furthest = np.minimum(
                furthest,
                np.minimum(self.lengths[left_idx], self.lengths[right_idx] - diagonals),
            )
            in_bounds = furthest >= np.maximum(0, -diagonals)
            left_pos = self._starts[left_idx] + furthest
            right_pos = self._starts[right_idx] + furthest + diagonals
            furthest[in_bounds] += _common_prefix_lengths(
                self._codes, left_pos[in_bounds], right_pos[in_bounds]
            )
            furthest[~in_bounds] = _UNREACHED

            done = (
                (furthest == self.lengths[left_idx])
                & (furthest + diagonals == self.lengths[right_idx])
            ).any(axis=1)
            is_within[active[done]] = True
            pending = ~done & (limits[active] > edits)
            if not pending.any():
                return is_within
            active = active[pending]
            padded = np.pad(
                furthest[pending], ((0, 0), (2, 2)), constant_values=_UNREACHED
            )
            furthest = np.maximum(
                padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
            )

            strips = lengths[0, active] // _STRIP_ROWS + 1
            batched_cost = (limits[active].max() + _STRIP_ROWS) * (
                strips.sum() + strips.max() * _COLUMN_OVERHEAD
            )
            per_pair_cost = (
                lengths[0, active] * (limits[active] // _STRIP_ROWS + _BAND_OVERHEAD)
            ).sum()
            if _COLUMNS_PER_CELL * edits**2 * len(active) > min(
                batched_cost, per_pair_cost
            ):
                break
        if per_pair_cost < batched_cost:
            for pair in active:
                texts = (
                    self._codes[start : start + size]
                    for start, size in zip(starts[:, pair], lengths[:, pair])
                )
                is_within[pair] = _within_banded_distance(*texts, int(limits[pair]))
            return is_within
        alphabet_size = int(self._letters.max()) + 1
        for chunk in slice_by_weight(
            limits[active] + _STRIP_ROWS + alphabet_size, 2 * _CELLS_PER_STEP
        ):
            pairs = active[chunk]
            is_within[pairs] = self._sweep(
                starts[:, pairs], lengths[:, pairs], limits[pairs], alphabet_size
            )
        return is_within

    def _read(
        self, starts: np.ndarray, lengths: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        symbols = self._letters.take(starts + positions, mode="clip")
        return np.where(positions < lengths, symbols, 1) * (positions >= 0)

    def _sweep(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        limits: np.ndarray,
        alphabet_size: int,
    ) -> np.ndarray:
        """Compute each pair's DP band strip by strip, stopping early once its final diagonal exceeds the limit.

        Both texts are padded to the end of a strip with the same symbol, which does not affect the distance.
        """
        is_within = np.zeros(len(limits), bool)
        active = np.arange(len(limits))
        length_diff = lengths[0] - lengths[1]
        band_offset = corner = (limits + length_diff) // 2
        columns = np.arange(limits.max() + _STRIP_ROWS)[:, None]
        pos_deltas = (columns >= band_offset).astype(np.uint64)
        neg_deltas = (columns < band_offset).astype(np.uint64)
        for top in count(0, _STRIP_ROWS):
            match_masks = np.zeros(len(active) * alphabet_size, np.uint64)
            base = np.arange(len(active)) * alphabet_size
            row_keys = base + self._read(
                starts[0, active], lengths[0, active], top + columns[:_STRIP_ROWS]
            )
            for row, keys in enumerate(row_keys):
                match_masks[keys] |= np.uint64(1 << row)
            column_keys = base + self._read(
                starts[1, active],
                lengths[1, active],
                top - band_offset[active] + columns,
            )
            _fill_strip(match_masks.take(column_keys), pos_deltas, neg_deltas)

            deltas = (pos_deltas - neg_deltas).view(np.int64)
            corner = corner + _STRIP_ROWS + deltas[:_STRIP_ROWS].sum(axis=0)
            before_diagonal = (
                columns[:-_STRIP_ROWS] < (band_offset - length_diff)[active]
            )
            feasible = (
                corner + (deltas[_STRIP_ROWS:] * before_diagonal).sum(axis=0)
                <= limits[active]
            )
            finished = lengths[0, active] <= top + _STRIP_ROWS
            is_within[active[feasible & finished]] = True
            pending = np.flatnonzero(feasible & ~finished)
            if not len(pending):
                return is_within
            active, corner = active[pending], corner[pending]
            new_columns = np.zeros((_STRIP_ROWS, len(active)), np.uint64)
            pos_deltas = np.concatenate(
                [pos_deltas[_STRIP_ROWS:].take(pending, axis=1), new_columns + 1]
            )
            neg_deltas = np.concatenate(
                [neg_deltas[_STRIP_ROWS:].take(pending, axis=1), new_columns]
            )
