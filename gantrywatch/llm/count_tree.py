"""An R-tree over count vectors for candidate generation in set similarity search (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented by its vector of token counts per group. The sum of the
element-wise minima of two vectors is an upper bound on the overlap of their sets. Computed against the upper corner of
a bounding box, the same sum bounds the overlap with every set in that box.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from gantrywatch.llm.arrays import parent_indices, concat_ranges

GROUPS = 128
FANOUT = 8

_PAIR_BATCH_SIZE = 1 << 14


def build_count_vectors(
    tokens: np.ndarray, offsets: np.ndarray, groups: int = GROUPS
) -> np.ndarray:
    """Return the vector of per-group token counts for each set of hashed tokens."""
    flat_indices = parent_indices(offsets) * groups + (tokens >> 32) % groups
    return (
        np.bincount(flat_indices, minlength=(len(offsets) - 1) * groups)
        .reshape(-1, groups)
        .astype(np.int32)
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class _TreeLevel(NamedTuple):
    """Each node's upper bounding box corner and minimum set size. Children of node ``i`` start at ``i * FANOUT``."""

    corners: np.ndarray
    least_sizes: np.ndarray


class CountTree:
    """A packed R-tree, bulk-loaded top-down by splitting on the dimension with the highest variance."""

    def __init__(self, points: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        self._levels = [
            _TreeLevel(points[self._order], points[self._order].sum(axis=1))
        ]
        while len((child_level := self._levels[0]).corners) > 1:
            child_offsets = np.arange(0, len(child_level.corners), FANOUT)
            boxes = np.maximum.reduceat(
                child_level.corners, child_offsets
            ), np.minimum.reduceat(child_level.least_sizes, child_offsets)
            self._levels.insert(0, _TreeLevel(*boxes))

    def search(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (probe, point) index pairs whose similarity upper bound meets the threshold."""
        sizes = probes.sum(axis=1)
        stack = (
            [(0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
            if len(self._order)
            else []
        )
        while stack:
            depth, probe_ids, node_ids = stack.pop()
            corners, min_sizes = self._levels[depth]
            max_overlap = np.minimum(probes[probe_ids], corners[node_ids]).sum(axis=1)
            is_candidate = meets_jaccard_threshold(
                max_overlap,
                sizes[probe_ids],
                np.maximum(min_sizes[node_ids], max_overlap),
                threshold,
            )
            probe_ids = probe_ids[is_candidate]
            node_ids = node_ids[is_candidate]
            if depth == len(self._levels) - 1:
                yield probe_ids, self._order[node_ids]
                continue
            child_counts = np.minimum(
                FANOUT, len(self._levels[depth + 1].corners) - node_ids * FANOUT
            )
            probe_ids = np.repeat(probe_ids, child_counts)
            node_ids = concat_ranges(node_ids * FANOUT, child_counts)
            for start in range(0, len(probe_ids), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        depth + 1,
                        probe_ids[start : start + _PAIR_BATCH_SIZE],
                        node_ids[start : start + _PAIR_BATCH_SIZE],
                    )
                )


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order point indices so that each subtree covers a contiguous range of nearby points."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    partitions = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate(
        [_bulk_load_order(points, partition) for partition in partitions]
    )
