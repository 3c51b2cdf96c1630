"""Segmentation lattices over vocabulary pieces, with the forward-backward algorithm.

Every segmentation has a boundary wherever no piece can span two adjacent bytes. The spans between
these boundaries, called units, are roughly words. A text's lattice is the concatenation of its
units' lattices, so each distinct unit in a batch of texts is processed only once.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.pieces import Vocabulary

_END_OF_UNIT = 0xFF


class Units(NamedTuple):
    """Dictionary-encoded units of a batch of concatenated texts."""

    distinct: pa.Array
    # For each occurrence: its index in `distinct` and its starting byte offset.
    kinds: np.ndarray
    starts: np.ndarray
    # The occurrences of text n are the slice bounds[n]:bounds[n + 1].
    bounds: np.ndarray

    def of_texts(self, start: int, end: int) -> "Units":
        """Return the units of texts in the range [start, end), preserving indices in `distinct`."""
        bounds = self.bounds[start : end + 1]
        unit_ids = self.kinds[bounds[0] : bounds[-1]]
        starts = self.starts[bounds[0] : bounds[-1]]
        return Units(self.distinct, unit_ids, starts - starts[:1], bounds - bounds[0])


def split_units(texts: Sequence[bytes], vocabulary: Vocabulary) -> Units:
    """Split UTF-8 texts at every boundary that no vocabulary piece can span."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.separable(data[:-1], data[1:])
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    units = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    bounds = np.searchsorted(offsets, text_bounds)
    return Units(units.dictionary, units.indices.to_numpy(), offsets[:-1], bounds)


class Lattice:
    """Segmentation lattices for a batch of units. Nodes are byte positions and edges are pieces.

    Characters without a single-character piece use byte fallback, so every unit has a path.

    Attributes:
        entries, exits: The first and last node of each unit.
        degree, first_edge: Each node's out-degree and the index of its first outgoing edge. A
            node's edges are numbered consecutively, longest piece first.
        source, target, piece: The source node, target node and piece id of each edge.
    """

    def __init__(self, units: pa.Array, vocabulary: Vocabulary):
        lengths = pc.binary_length(units).to_numpy().astype(np.int64)
        self.exits = np.cumsum(lengths + 1) - 1
        self.entries = self.exits - lengths
        self._longest_first = np.argsort(-lengths, kind="stable")
        self._longer_than = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]

        terminator = bytes([_END_OF_UNIT])
        data = np.frombuffer(terminator.join(units.to_pylist()) + terminator, np.uint8)
        matches = list(vocabulary.occurrences(data))
        fallback_positions = _unknown_character_byte_positions(data, matches)
        matches.insert(
            0, (1, fallback_positions, vocabulary.byte_ids[data[fallback_positions]])
        )

        self.degree = np.zeros(len(data), np.int32)
        for _, starts, _ in matches:
            self.degree[starts] += 1
        self.first_edge = np.cumsum(self.degree) - self.degree
        self.source = np.repeat(np.arange(len(data), dtype=np.int32), self.degree)
        self.target = np.empty_like(self.source)
        self.piece = np.empty_like(self.source)
        next_edge = self.first_edge.copy()
        for length, starts, piece_ids in reversed(matches):
            edges = next_edge[starts]
            self.target[edges], self.piece[edges] = starts + length, piece_ids
            next_edge[starts] = edges + 1

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return, for each node, the log total weight of all paths from its unit's entry to it.

        `log_weights` has one row per piece id and, optionally, one column per model.
        """
        log_alpha = self._start_at(self.entries, log_weights)
        entries = self.entries[self._longest_first]
        for step, n_active in enumerate(self._longer_than):
            edges, _ = self._edges_from(entries[:n_active] + step)
            targets = self.target[edges]
            path_scores = log_alpha.take(self.source[edges], 0) + log_weights.take(
                self.piece[edges], 0
            )
            log_alpha[targets] = np.logaddexp(log_alpha.take(targets, 0), path_scores)
        return log_alpha

    def backward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return, for each node, the log total weight of all paths from it to its unit's exit."""
        log_beta = self._start_at(self.exits, log_weights)
        exits = self.exits[self._longest_first]
        for step, n_active in enumerate(self._longer_than, 1):
            nodes = exits[:n_active] - step
            nodes = nodes[self.degree[nodes] > 0]
            edges, offsets = self._edges_from(nodes)
            path_scores = log_weights.take(self.piece[edges], 0) + log_beta.take(
                self.target[edges], 0
            )
            log_beta[nodes] = np.logaddexp.reduceat(path_scores, offsets)
        return log_beta

    def expected_counts(
        self, log_weights: np.ndarray, unit_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by `unit_counts`."""
        log_alpha = self.forward(log_weights)
        log_beta = self.backward(log_weights)
        unit_ids = np.searchsorted(self.exits, self.source)
        edge_scores = (
            log_alpha[self.source] + log_weights[self.piece] + log_beta[self.target]
        )
        edge_counts = (
            np.exp(edge_scores - log_alpha[self.exits][unit_ids])
            * unit_counts[unit_ids]
        )
        return np.bincount(self.piece, edge_counts, len(log_weights))

    def later_edges(self) -> Iterator[np.ndarray]:
        """Yield the second outgoing edge of every node that has one, then the third, and so on."""
        nodes = np.flatnonzero(self.degree > 1)
        for rank in range(1, self.degree.max()):
            nodes = nodes[self.degree[nodes] > rank]
            yield self.first_edge[nodes] + rank

    def _start_at(self, nodes: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        log_sums = np.full((len(self.degree), *log_weights.shape[1:]), -np.inf)
        log_sums[nodes] = 0
        return log_sums

    def _edges_from(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edges of `nodes` and each node's start offset in that array."""
        degree = self.degree[nodes]
        offsets = np.cumsum(degree) - degree
        shifts = np.repeat(self.first_edge[nodes] - offsets, degree)
        return shifts + np.arange(len(shifts)), offsets


def _unknown_character_byte_positions(
    data: np.ndarray, matches: list[tuple]
) -> np.ndarray:
    """Return the byte positions of all characters that have no single-character piece."""
    char_width = 1 + (data >= 0xC0).view(np.uint8) + (data >= 0xE0) + (data >= 0xF0)
    is_known = data == _END_OF_UNIT
    for length, starts, _ in matches[:4]:
        char_starts = starts[char_width[starts] == length]
        for offset in range(length):
            is_known[char_starts + offset] = True
    return np.flatnonzero(~is_known)
