"""Batched forward filtering and backward sampling over the subword piece lattice (Kudo, 2018).

A segmentation is sampled with probability proportional to the product of its piece weights. The lattice splits
into independent chunks wherever two adjacent bytes do not occur together in any piece. The forward pass runs once
per distinct chunk, usually a word, and each occurrence of that chunk is then sampled independently.
A run with no such split point, such as a million spaces, is split every 4,096 bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    expand_row_indices,
    mix64,
    sizes_to_offsets,
    row_sums,
    flag_run_starts,
)

_DEAD, _ROOT = 0, 1
_MAX_CHUNK_LENGTH = 4096


class PieceTrie(NamedTuple):
    """A byte-level trie of pieces. ``steps[n]`` encodes the transition into node n + 2 as 256 * parent + byte."""

    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, piece_ids: dict[bytes, int]) -> "PieceTrie":
        """Build a trie from a piece-to-id mapping, which must include all 256 single-byte pieces."""
        children, terminal_nodes = {}, []
        for piece in piece_ids:
            node = _ROOT
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 2)
            terminal_nodes.append(node)
        piece_at = np.full(len(children) + 2, -1, np.int32)
        piece_at[terminal_nodes] = list(piece_ids.values())
        return cls(np.array(list(children), np.int32), piece_at)


class _Edges(NamedTuple):
    """Lattice edges grouped by end position, with each group starting at index ``first[position]``.

    ``pieces`` holds the piece ids, and ``chances`` the probability that each is the last piece up to that position.
    """

    first: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray


class LatticeSampler:
    """Samples segmentations, given the byte length and weight of each piece id."""

    def __init__(self, trie: PieceTrie, lengths: np.ndarray, weights: np.ndarray):
        self._piece_at = trie.piece_at
        self._lengths = lengths
        self._weights = weights
        node_count = len(trie.piece_at)
        self._next = np.zeros(256 * node_count, np.min_scalar_type(node_count))
        self._next[trie.steps] = np.arange(2, node_count)
        parents, edge_bytes = np.divmod(trie.steps, 256)
        has_prefix = parents != _ROOT
        self._joined = np.zeros(256 * 256, bool)
        self._joined[
            256 * edge_bytes[parents[has_prefix] - 2] + edge_bytes[has_prefix]
        ] = True

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sampled piece ids and their per-text offsets. A text's ids depend only on its bytes and its seed."""
        if not len(data):
            return np.zeros(0, np.int32), offsets
        chunk_offsets = self._cuts(data, offsets)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        _, dict_offsets, dict_data = chunks.dictionary.buffers()
        dict_offsets = np.frombuffer(dict_offsets, np.int64, len(chunks.dictionary) + 1)
        edges = self._filter_forward(
            np.frombuffer(dict_data, np.uint8, dict_offsets[-1]), dict_offsets
        )

        # The random value at each byte is a hash of the text's seed and the byte's offset within that text.
        base_seeds = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        base_seeds = np.repeat(
            base_seeds, np.diff(np.searchsorted(chunk_offsets, offsets))
        )
        piece_ending_at = self._sample_backward(
            edges,
            dict_offsets[chunks.indices.to_numpy() + 1],
            chunk_offsets,
            base_seeds,
        )
        is_piece_end = piece_ending_at >= 0
        return piece_ending_at[is_piece_end], sizes_to_offsets(
            row_sums(is_piece_end, offsets)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        oversized = np.flatnonzero(np.diff(boundaries) > _MAX_CHUNK_LENGTH)
        chunk_indices, split_indices = expand_row_indices(
            (boundaries[oversized + 1] - boundaries[oversized] - 1) // _MAX_CHUNK_LENGTH
        )
        return np.insert(
            boundaries,
            oversized[chunk_indices] + 1,
            boundaries[oversized[chunk_indices]]
            + _MAX_CHUNK_LENGTH * (split_indices + 1),
        )

    def _filter_forward(self, data: np.ndarray, offsets: np.ndarray) -> _Edges:
        """Run the forward pass over all chunks in lockstep, tracking the prefix weight of each partial trie match."""
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        chunk_ids = np.zeros(0, np.int64)
        nodes = np.zeros(0, np.int64)
        prefix_weights = np.zeros(0)
        first_edge = np.zeros(len(data), np.int64)
        pieces = []
        probabilities = []
        edge_count = 0
        for step, num_active in enumerate(active_counts.tolist()):
            active = np.flatnonzero((chunk_ids < num_active) & (nodes != _DEAD))
            positions = starts[:num_active] + step
            chunk_ids = np.concatenate([chunk_ids[active], np.arange(num_active)])
            prefix_weights = np.concatenate(
                [prefix_weights[active], np.ones(num_active)]
            )
            nodes = self._next[
                256 * np.concatenate([nodes[active], np.full(num_active, _ROOT)])
                + data[positions][chunk_ids]
            ]

            piece_ids = self._piece_at.take(nodes)
            matched = np.flatnonzero(piece_ids >= 0)
            matched = matched[np.argsort(chunk_ids[matched], kind="stable")]
            edge_chunks = chunk_ids[matched]
            piece_ids = piece_ids[matched]
            edge_weights = prefix_weights[matched] * self._weights.take(piece_ids)
            total_weights = np.bincount(edge_chunks, edge_weights)
            first_edge[positions] = edge_count + np.flatnonzero(
                flag_run_starts(edge_chunks)
            )
            edge_count += len(edge_chunks)
            pieces.append(piece_ids)
            probabilities.append(
                (edge_weights / total_weights[edge_chunks]).astype(np.float32)
            )
            prefix_weights /= total_weights[chunk_ids]
        edges = _Edges(
            first_edge, np.concatenate(pieces), np.concatenate(probabilities)
        )
        # The last edge at each position absorbs any probability mass lost to rounding.
        edges.chances[first_edge - 1] = np.inf
        return edges

    def _sample_backward(
        self,
        edges: _Edges,
        dict_ends: np.ndarray,
        chunk_offsets: np.ndarray,
        base_seeds: np.ndarray,
    ) -> np.ndarray:
        """Sample each chunk occurrence from right to left. Return the id of the piece ending at each byte, or -1."""
        piece_ending_at = np.full(chunk_offsets[-1], -1, np.int32)
        positions = chunk_offsets[1:] - 1
        starts = chunk_offsets[:-1]
        shifts = dict_ends - chunk_offsets[1:]
        while len(positions):
            edge_ids = edges.first[positions + shifts]
            residuals = (
                mix64(base_seeds + positions.view(np.uint64) * GOLDEN_GAMMA) >> 11
            ).view(np.int64) * 2.0**-53 - edges.chances[edge_ids]
            pending = np.flatnonzero(residuals >= 0)
            while len(pending):
                edge_ids[pending] += 1
                residuals[pending] -= edges.chances[edge_ids[pending]]
                pending = pending[residuals[pending] >= 0]
            piece_ending_at[positions] = piece_ids = edges.pieces[edge_ids]
            positions = positions - self._lengths.take(piece_ids)
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]
            shifts = shifts[active]
            base_seeds = base_seeds[active]
        return piece_ending_at
