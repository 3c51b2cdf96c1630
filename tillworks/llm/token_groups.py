"""Shingle sets, and groups of sets that are dictionary-encoded and compared in bulk."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
# Membership matrices are multiplied in blocks of at most this many entries.
_BLOCK_ENTRIES = 2**22


def hash_shingles(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of `width` words.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words has one shingle, and a text with no words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    count = max(len(words) - width + 1, 1)
    shingles = hashes[:count]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + count]
    shingles = np.sort(shingles)
    is_first = np.ones(count, bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first]


def pack_integers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers; the high bytes of small values compress well."""
    return pa.compress(
        numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def unpack_integers(data: bytes, count: int) -> np.ndarray:
    """Decompress `count` packed integers as unsigned 32-bit values."""
    byte_planes = pa.decompress(data, 4 * count, "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view(np.uint32)
        .ravel()
    )


class Group(NamedTuple):
    """A group of shingle sets. `places` concatenates each set's indices into `union`."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, ids: Sequence[int], copies: Sequence[int], sets: Sequence[np.ndarray]
    ) -> "Group":
        union, indices = np.unique(np.concatenate(sets), return_inverse=True)
        members = np.array([ids, copies, list(map(len, sets))], np.int64)
        return cls(*members, union, indices.astype(np.int32))

    def to_bytes(self) -> bytes:
        """Serialise the group with delta-encoded indices, which compress well for similar sets."""
        header = np.array([len(self.ids), len(self.union)], np.int64)
        deltas = np.diff(self.places, prepend=np.int32(0))
        uncompressed = b"".join(part.tobytes() for part in (header, *self[:-1]))
        return uncompressed + pack_integers(deltas)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Group":
        header = np.frombuffer(data, np.int64, 2)
        members = np.frombuffer(data, np.int64, 3 * header[0], header.nbytes)
        union = np.frombuffer(
            data, np.uint64, header[1], header.nbytes + members.nbytes
        )
        ids, copies, sizes = members.reshape(3, -1)
        packed = data[header.nbytes + members.nbytes + union.nbytes :]
        deltas = unpack_integers(packed, int(sizes.sum())).view(np.int32)
        return cls(ids, copies, sizes, union, np.cumsum(deltas, dtype=np.int32))


def find_links_within(group: Group, threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of distinct members that meet the Jaccard `threshold`."""
    members = np.arange(len(group.ids))
    shared_indices = np.flatnonzero(np.bincount(group.places) > 1)
    overlaps = _overlaps(
        (group, members, shared_indices), (group, members, shared_indices)
    )
    np.fill_diagonal(overlaps, 0)
    return _meets_jaccard_threshold(
        overlaps, group.sizes[:, None], group.sizes, threshold
    )


def find_links_between(queries: Group, group: Group, threshold: Fraction) -> np.ndarray:
    """Return which `queries` (rows) and `group` members (columns) meet the Jaccard `threshold`.

    A query's overlap with the group's union is an upper bound on its overlap with any member. Exact
    overlaps are computed only for queries that could reach the threshold given that bound.
    """
    _, query_indices, group_indices = np.intersect1d(
        queries.union, group.union, assume_unique=True, return_indices=True
    )
    in_union = np.zeros(len(queries.union), np.int64)
    in_union[query_indices] = 1
    bounds = np.add.reduceat(
        in_union[queries.places], np.cumsum(queries.sizes) - queries.sizes
    )
    best_size = np.maximum(bounds, group.sizes.min())
    candidates = np.flatnonzero(
        _meets_jaccard_threshold(bounds, queries.sizes, best_size, threshold)
    )

    adjacency = np.zeros((len(queries.ids), len(group.ids)), bool)
    if len(candidates):
        overlaps = _overlaps(
            (queries, candidates, query_indices),
            (group, np.arange(len(group.ids)), group_indices),
        )
        sizes = queries.sizes[candidates, None]
        adjacency[candidates] = _meets_jaccard_threshold(
            overlaps, sizes, group.sizes, threshold
        )
    return adjacency


def min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id in the connected component of each row and column of `adjacency`."""
    sentinel = np.iinfo(np.int64).max
    while True:
        new_column_ids = np.minimum(
            column_ids, np.where(adjacency, row_ids[:, None], sentinel).min(axis=0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, new_column_ids, sentinel).min(axis=1)
        )
        if np.array_equal(new_row_ids, row_ids):
            return row_ids, new_column_ids
        row_ids, column_ids = new_row_ids, new_column_ids


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
):
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _overlaps(*sides: tuple[Group, np.ndarray, np.ndarray]) -> np.ndarray:
    """Count pairwise overlaps of selected members of two groups, over aligned union indices."""
    entries = [_nonzero_indices(*side) for side in sides]
    row_counts = [len(members) for _, members, _ in sides]
    n_shared = len(sides[0][2])
    overlaps = np.zeros(row_counts, np.int64)
    step = _BLOCK_ENTRIES // max(row_counts)
    for start in range(0, n_shared, step):
        blocks = [
            np.zeros((n_rows, min(step, n_shared - start)), np.float32)
            for n_rows in row_counts
        ]
        for block, (rows, columns) in zip(blocks, entries):
            in_block = (columns >= start) & (columns < start + step)
            block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (blocks[0] @ blocks[1].T).astype(np.int64)
    return overlaps


def _nonzero_indices(
    group: Group, members: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nonzero coordinates of the membership matrix of `members` by union `indices`."""
    row_map = np.full(len(group.ids), -1)
    column_map = np.full(len(group.union), -1)
    row_map[members], column_map[indices] = np.arange(len(members)), np.arange(
        len(indices)
    )
    rows = np.repeat(row_map, group.sizes)
    columns = column_map[group.places]
    is_selected = (rows >= 0) & (columns >= 0)
    return rows[is_selected], columns[is_selected]
