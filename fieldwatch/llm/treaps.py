"""A K2-treap (Brisaboa et al., 2014): a sparse grid of weights stored as a heap-ordered quadtree.

Each node is a non-empty cell. It stores the cell's maximum-weight point, which is excluded from its
descendants, so its weight is an upper bound for its subtree. A grid with more rows than columns is
split into a stack of square trees. Nodes are stored in level order without pointers: a four-bit
mask marks the quadrants that have children, a point's position is relative to its cell, and its
weight is delta-encoded against its parent's.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from fieldwatch.llm.batches import find_group_starts

LEVELS_TYPE = (
    "array<struct<n_nodes: int, quadrants: binary, places: binary, drops: binary>>"
)

_LEVEL_ARROW_TYPE = pa.struct(
    {
        "n_nodes": pa.int32(),
        "quadrants": pa.binary(),
        "places": pa.binary(),
        "drops": pa.binary(),
    }
)
# Column ranges with similar upper bounds are expanded in batches of about this many cells.
_CELLS_PER_STEP = 8192
# Masks for interleaving the bits of two integers: runs of 32, 16, 8, 4, 2 and 1 set bits.
_MORTON_MASKS = [
    ((1 << 64) - 1) // ((1 << width) + 1) for width in (32, 16, 8, 4, 2, 1)
]


def tree_height(n_columns: int) -> int:
    return (n_columns - 1).bit_length()


def encode(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, height: int
) -> pa.Array:
    """Encode distinct points as `LEVELS_TYPE`. Every row up to the last must contain a point."""
    codes = _spread_bits(rows) << 1 | _spread_bits(columns)
    order = np.argsort(codes)
    codes, weights = codes[order], weights[order]
    levels = []
    parent_cells = None
    parent_weights = None
    while len(codes):
        n_bits = 2 * (height - len(levels))
        starts = find_group_starts(codes >> n_bits)
        max_indices = (
            np.maximum.reduceat(weights << 32 | np.arange(len(codes)), starts)
            & 0xFFFFFFFF
        )
        cells = codes[max_indices] >> n_bits
        max_weights = weights[max_indices]
        if parent_cells is None:
            quadrants, deltas = np.zeros(0, bool), max_weights
        else:
            parent_ids = parent_cells.searchsorted(cells >> 2)
            quadrants = np.zeros(4 * len(parent_cells), bool)
            deltas = parent_weights[parent_ids] - max_weights
            quadrants[4 * parent_ids + (cells & 3)] = True
        levels.append(
            {
                "n_nodes": len(cells),
                "quadrants": np.packbits(quadrants).tobytes(),
                "places": _pack_byte_planes(codes[max_indices] & (1 << n_bits) - 1),
                "drops": _pack_byte_planes(deltas),
            }
        )
        parent_cells, parent_weights = cells, max_weights
        codes = np.delete(codes, max_indices)
        weights = np.delete(weights, max_indices)
    return pa.array(levels, _LEVEL_ARROW_TYPE)


@dataclass(frozen=True)
class Treap:
    """A treap decoded for searching. Node 0 is the sentinel for empty cells; the roots follow it."""

    height: int
    children: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def decode(cls, encoded: pa.Array, height: int) -> "Treap":
        levels = encoded.to_pylist()
        n_nodes = 1 + sum(level["n_nodes"] for level in levels)
        children = np.zeros(4 * n_nodes, np.int32)
        rows, columns, weights = np.zeros((3, n_nodes), np.int32)
        parent_start, level_start = 0, 1
        for depth, level in enumerate(levels):
            size, shift = level["n_nodes"], height - depth
            nodes = slice(level_start, level_start + size)
            positions = _unpack_byte_planes(level["places"], size)
            deltas = _unpack_byte_planes(level["drops"], size)
            if depth:
                bits = np.unpackbits(np.frombuffer(level["quadrants"], np.uint8))
                slots = 4 * parent_start + np.flatnonzero(bits)
                children[slots] = np.arange(nodes.start, nodes.stop)
                parent_ids = slots >> 2
                cell_rows = rows[parent_ids] >> shift & ~1 | slots >> 1 & 1
                cell_columns = columns[parent_ids] >> shift & ~1 | slots & 1
                weights[nodes] = weights[parent_ids] - deltas
            else:
                cell_rows, cell_columns, weights[nodes] = np.arange(size), 0, deltas
            rows[nodes] = cell_rows << shift | _compact_bits(positions >> 1)
            columns[nodes] = cell_columns << shift | _compact_bits(positions)
            parent_start = level_start
            level_start = nodes.stop
        return cls(height, children, rows, columns, weights)

    def best_columns(
        self, rows: np.ndarray, factors: np.ndarray, current_top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns that would enter the top k, and their scores, highest first.

        `current_top_scores` holds the k best scores so far, in ascending order. A column's score is
        the sum of factor times weight over `rows`; ties go to the lowest column. This is a
        best-first branch-and-bound search that traverses the paths of all rows together. A column
        range has one cell on each path, and their maxima give an upper bound on its scores. Ranges
        with the highest bounds are split first, until no range can reach the k-th best score.
        """
        k = len(current_top_scores)
        top_scores = current_top_scores
        scores = np.zeros(1 << self.height, np.int64)
        is_final = np.zeros(1 << self.height, bool)
        roots = 1 + (rows >> self.height)[None]
        tiebreaker = count()
        root_batch = (
            np.zeros(1, np.int64),
            self.weights[roots] @ factors,
            roots,
            rows,
            factors,
        )
        heap = [(-root_batch[1][0], next(tiebreaker), self.height, root_batch)]
        while heap and -heap[0][0] >= (threshold := max(top_scores[0], 1)):
            _, _, level, (ranges, bounds, cells, rows, factors) = heapq.heappop(heap)
            n_candidates = np.count_nonzero(bounds >= threshold)
            ranges = ranges[:n_candidates]
            cells = cells[:n_candidates]
            matches = np.flatnonzero((self.rows.take(cells) == rows) & (cells > 0))
            points = cells.take(matches)
            contributions = self.weights[points] * factors[matches % len(rows)]
            np.add.at(scores, self.columns[points], contributions)
            if not level:
                is_final[ranges] = True
                top_scores = np.sort(np.concatenate([top_scores, scores[ranges]]))[-k:]
                continue

            level -= 1
            left_slots = 4 * cells + 2 * (rows >> level & 1)
            cells = self.children.take(np.concatenate([left_slots, left_slots + 1]))
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            max_partial_scores = scores.reshape(-1, 1 << level)[ranges].max(axis=1)
            bounds = max_partial_scores + self.weights.take(cells) @ factors
            order = np.argsort(-bounds)[: np.count_nonzero(bounds >= threshold)]
            batch_size = max(_CELLS_PER_STEP // max(len(rows), 1), 1)
            for start in range(0, len(order), batch_size):
                indices = order[start : start + batch_size]
                is_active = cells[indices].any(axis=0)
                paths = (
                    cells[indices][:, is_active],
                    rows[is_active],
                    factors[is_active],
                )
                batch = ranges[indices], bounds[indices], *paths
                heapq.heappush(
                    heap, (-bounds[indices[0]], next(tiebreaker), level, batch)
                )

        top_columns = np.flatnonzero(is_final & (scores >= max(top_scores[0], 1)))
        top_columns = top_columns[np.argsort(-scores[top_columns], kind="stable")[:k]]
        return top_columns, scores[top_columns]


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit i of each value to position 2i, for Morton encoding."""
    values = values.astype(np.int64)
    for width, mask in zip((16, 8, 4, 2, 1), _MORTON_MASKS[1:]):
        values |= values << width
        values &= mask
    return values


def _compact_bits(values: np.ndarray) -> np.ndarray:
    """Invert `_spread_bits`, ignoring the odd bits."""
    values = values & _MORTON_MASKS[-1]
    for width, mask in zip((1, 2, 4, 8, 16), _MORTON_MASKS[-2::-1]):
        values |= values >> width
        values &= mask
    return values


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Pack values into byte planes, using only as many planes as the maximum value needs."""
    n_planes = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n_planes].T.tobytes()


def _unpack_byte_planes(packed: bytes, size: int) -> np.ndarray:
    values = np.zeros(size, np.int64)
    for index, plane in enumerate(np.frombuffer(packed, np.uint8).reshape(-1, size)):
        values |= plane.astype(np.int64) << 8 * index
    return values
