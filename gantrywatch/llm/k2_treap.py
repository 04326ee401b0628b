"""A k^2-treap with k = 2, and a best-first search for the columns with the highest weighted sums over given rows.

The treap (Brisaboa et al., "K^2-treaps: range top-k queries in compact space", 2014) is a quadtree over the weighted
points of a grid. Each cell stores its maximum-value point, which is removed before the cell is split into quadrants,
so that the point's value is an upper bound for the whole subtree. Empty cells are omitted.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gantrywatch.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets

_MAX_SIDE_BITS = 31


class K2Treap:
    """Quadtree cells in level order, each with the ``row``, ``column`` and ``value`` of its maximum-value point.

    ``children[4 * cell + quadrant]`` is the index of a cell's child, or 0 if that quadrant is empty. The serialized
    form uses one bit per quadrant instead, since a child's index is the rank of its bit. It encodes each point as an
    offset within its cell, and each value as a delta from its parent's rank among the distinct values.
    """

    def __init__(self, serialized: bytes):
        arrays = _deserialize_arrays(serialized)
        self.height = int(next(arrays))
        distinct_values = next(arrays)
        levels = list(zip(arrays, arrays, arrays, arrays))
        tops = np.zeros(1, np.int32)
        lefts = np.zeros(1, np.int32)
        ranks = np.array([len(distinct_values) - 1])
        rows = []
        columns = []
        values = []
        level_masks = []
        for depth, (row_offsets, column_offsets, rank_deltas, packed_mask) in enumerate(
            levels
        ):
            ranks = ranks - rank_deltas
            rows.append((tops + row_offsets).astype(np.int32))
            columns.append((lefts + column_offsets).astype(np.int32))
            values.append(distinct_values[ranks])
            level_masks.append(np.unpackbits(packed_mask, count=4 * len(rank_deltas)))
            slots = np.flatnonzero(level_masks[-1])
            child_size = 1 << self.height - depth >> 1
            parents = slots >> 2
            tops = tops[parents] + (slots >> 1 & 1) * child_size
            lefts = lefts[parents] + (slots & 1) * child_size
            ranks = ranks[parents]
        self.row, self.column, self.value, child_mask = map(
            np.concatenate, (rows, columns, values, level_masks)
        )
        self.children = np.cumsum(child_mask, dtype=np.int32) * child_mask

    @staticmethod
    def pack(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> bytes:
        """Build and serialize a treap from one or more distinct points with non-negative integer values."""
        height = int(max(rows.max(), columns.max(), 1)).bit_length()
        if height > _MAX_SIDE_BITS:
            raise ValueError(f"A grid may have 2**{_MAX_SIDE_BITS} rows and columns.")
        distinct_values = np.unique(values)
        morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(morton_codes)
        # A point's priority has its value rank in the high bits and its input index in the low 32 bits.
        morton_codes = morton_codes[order]
        priorities = np.searchsorted(distinct_values, values)[order] << 32 | order
        arrays = [np.array(height), distinct_values]
        parent_ranks = np.array([len(distinct_values) - 1])
        starts = np.zeros(1, np.int64)
        for side_bits in range(height, -1, -1):
            cells = morton_codes[starts] >> 2 * side_bits
            max_priorities = np.maximum.reduceat(priorities, starts)
            is_remaining = priorities != np.repeat(
                max_priorities, np.diff(starts, append=len(priorities))
            )
            morton_codes = morton_codes[is_remaining]
            priorities = priorities[is_remaining]
            quadrants = morton_codes >> 2 * max(side_bits - 1, 0)
            starts = run_offsets(quadrants)[:-1]
            parents = np.searchsorted(cells, quadrants[starts] >> 2)
            child_mask = np.zeros(4 * len(cells), bool)
            child_mask[4 * parents + (quadrants[starts] & 3)] = True

            ranks = max_priorities >> 32
            point_idx = max_priorities & 0xFFFFFFFF
            offset_mask = (1 << side_bits) - 1
            arrays += map(
                _downcast,
                (
                    rows[point_idx] & offset_mask,
                    columns[point_idx] & offset_mask,
                    parent_ranks - ranks,
                ),
            )
            arrays.append(np.packbits(child_mask))
            parent_ranks = ranks[parents]
            if not len(priorities):
                break
        return _serialize_arrays(arrays)


class RowQueries(NamedTuple):
    """A query batch: the grid ``rows`` to sum, their non-negative ``weights``, and per-query offsets (``bounds``)."""

    rows: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class Hits(NamedTuple):
    """Search results as parallel arrays of query, column and score."""

    query: np.ndarray
    column: np.ndarray
    score: np.ndarray


class _Ranges(NamedTuple):
    """Unexplored ranges of ``2 ** width_bits`` columns per query, with their slices of the path buffers."""

    query: np.ndarray
    first_column: np.ndarray
    width_bits: np.ndarray
    bound: np.ndarray
    first_path: np.ndarray
    paths: np.ndarray

    def chosen(self, mask: np.ndarray) -> "_Ranges":
        indices = np.flatnonzero(mask)
        return _Ranges(*(field[indices] for field in self))


class BestFirstSearch:
    """Traverses the treap for all rows of a query at once, expanding the column range with the highest bound first.

    Each path in a range ends at the cell that covers its row there, or at a point in its row that an ancestor cell
    stores (encoded as ``~cell``). The weighted sum of their values is an upper bound on the score of every column in
    the range, and is the exact score once the range is a single column. To vectorize the search, each step splits all
    ranges whose bound is at least three quarters of their query's highest bound.
    """

    def __init__(self, treap: K2Treap, queries: RowQueries):
        self._treap, self._queries = treap, queries
        self._terms = np.arange(len(queries.rows), dtype=np.int32)
        self._ends = np.zeros(len(queries.rows), np.int32)
        self.visited = len(queries.rows)

    def hits(self, min_scores: np.ndarray) -> Iterator[Hits]:
        """Yield the columns that reach their query's minimum score.

        ``min_scores`` must be positive. The caller may increase them in place during iteration.
        """
        offsets = self._queries.bounds
        num_queries = len(min_scores)
        upper_bounds = self._sums(self._terms, self._ends, offsets)
        root_ranges = (
            np.arange(num_queries),
            np.zeros(num_queries, np.int32),
            np.full(num_queries, self._treap.height, np.int32),
        )
        frontier = _Ranges(
            *root_ranges, upper_bounds, offsets[:-1], np.diff(offsets)
        ).chosen(upper_bounds >= min_scores)
        while len(frontier.query):
            max_bounds = np.zeros(num_queries, np.int64)
            np.maximum.at(max_bounds, frontier.query, frontier.bound)
            is_selected = (
                frontier.bound
                >= np.maximum(max_bounds - max_bounds // 4, min_scores)[frontier.query]
            )
            is_leaf = frontier.width_bits == 0
            if len((leaves := frontier.chosen(is_selected & is_leaf)).query):
                yield Hits(leaves.query, leaves.first_column, leaves.bound)
            is_viable = frontier.bound >= min_scores[frontier.query]
            subranges = self._halves(
                frontier.chosen(is_selected & ~is_leaf & is_viable), min_scores
            )
            frontier = _Ranges(
                *map(
                    np.concatenate,
                    zip(frontier.chosen(~is_selected & is_viable), *subranges),
                )
            )

    def _halves(self, ranges: _Ranges, min_scores: np.ndarray) -> Iterator[_Ranges]:
        treap = self._treap
        path_idx = concat_ranges(ranges.first_path, ranges.paths)
        terms = self._terms[path_idx]
        ends = self._ends[path_idx]
        width_bits = ranges.width_bits - 1
        rows = self._queries.rows[terms]
        shifts = np.repeat(width_bits, ranges.paths)
        cells = _decode_cell_ids(ends)
        quadrants = 4 * cells + 2 * (rows >> shifts & 1)
        row_matches = np.flatnonzero(treap.row[cells] == rows)
        sides = treap.column[cells[row_matches]] >> shifts[row_matches] & 1
        for side in (0, 1):
            successors = np.zeros((len(cells), 2), np.int32)
            side_matches = row_matches[sides == side]
            successors[:, 0] = treap.children[quadrants + side] * (ends >= 0)
            successors[side_matches, 1] = ~cells[side_matches]
            active_idx = np.flatnonzero(successors)
            new_terms = terms[active_idx >> 1]
            new_ends = successors.ravel()[active_idx]
            offsets = np.searchsorted(active_idx, 2 * sizes_to_offsets(ranges.paths))
            upper_bounds = self._sums(new_terms, new_ends, offsets)
            columns = ranges.first_column + (side << width_bits)
            start = self._keep(new_terms, new_ends)
            subranges = _Ranges(
                ranges.query,
                columns,
                width_bits,
                upper_bounds,
                start + offsets[:-1],
                np.diff(offsets),
            )
            yield subranges.chosen(upper_bounds >= min_scores[ranges.query])

    def _sums(
        self, terms: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return np.diff(
            sizes_to_offsets(
                self._queries.weights[terms] * self._treap.value[_decode_cell_ids(ends)]
            )[offsets]
        )

    def _keep(self, terms: np.ndarray, ends: np.ndarray) -> int:
        """Append paths to the path buffers and return their start offset."""
        start, self.visited = self.visited, self.visited + len(terms)
        if self.visited > len(self._terms):
            padding = np.empty(self.visited, np.int32)
            self._terms, self._ends = np.concatenate(
                [self._terms, padding]
            ), np.concatenate([self._ends, padding])
        self._terms[start : self.visited], self._ends[start : self.visited] = (
            terms,
            ends,
        )
        return start


def _decode_cell_ids(ends: np.ndarray) -> np.ndarray:
    return np.maximum(ends, ~ends)


def _spread_bits(numbers: np.ndarray) -> np.ndarray:
    """Insert a zero bit before each bit, so that two numbers can be interleaved into a Morton (Z-order) code."""
    lookup = np.zeros(1, np.int64)
    for bit in range(int(numbers.max()).bit_length()):
        lookup = np.concatenate([lookup, lookup | 1 << 2 * bit])
    return lookup[numbers]


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _serialize_arrays(arrays: list[np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def _deserialize_arrays(serialized: bytes) -> Iterator[np.ndarray]:
    buffer = io.BytesIO(serialized)
    while buffer.tell() < len(serialized):
        yield np.load(buffer)
