"""NumPy helpers for executor-side code. Ragged arrays are represented as flat values plus offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 32
_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_row_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row of every value, given the row sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(np.arange(len(sizes)), sizes), np.arange(offsets[-1]) - np.repeat(
        offsets[:-1], sizes
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0, and unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices. A slice may exceed ``limit``, but by less than its last row's weight."""
    starts = np.flatnonzero(
        flag_run_starts(sizes_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(weights)])]


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split texts into slices of about ``limit`` bytes to bound task memory regardless of batch size."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, limit
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    non_null = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = non_null.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        non_null.offset : non_null.offset + len(non_null) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text, preserving nulls."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets. Nulls are treated as empty."""
    utf32 = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), sizes_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    span, chunk_idx = expand_row_indices((lengths[long_spans] - 1) // 8)
    span = long_spans[span]
    byte_offset = 8 * (chunk_idx + 1)
    tail_chunks = (
        chunks[starts[span] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - byte_offset, 8)]
    )
    np.add.at(hashes, span, mix64(tail_chunks + mix64(byte_offset)))
    return mix64(hashes)


def word_hashes(
    texts: pa.Array, is_word_byte: np.ndarray = _IS_WORD_BYTE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offset into those hashes.

    ``is_word_byte`` is a lookup table of the bytes that can occur in a word: by default all but ASCII whitespace.
    """
    data, offsets = utf8_bytes(wrap_texts(texts, "", " "))
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words ending at each word. N-grams are truncated at the start of a text."""
    hashes = words.copy()
    for lag in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[lag:] += words[:-lag] * (positions[lag:] >= lag)
    return mix64(hashes)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
