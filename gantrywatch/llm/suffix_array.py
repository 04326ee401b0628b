"""Suffix array construction for one shard, using two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Suffixes are sorted by their first ``depth`` bytes, which is sufficient to find repeated substrings of that length.
The text is treated as zero-padded past its end.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gantrywatch.llm.arrays import concat_ranges, run_offsets

_COMPARISON_BATCH_SIZE = 4096


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. Each L-type suffix is its first
    byte plus a smaller suffix, so their order is induced in a single ascending scan over the first-byte buckets.
    """
    if not len(text):
        return np.empty(0, np.int64)
    runs = run_offsets(text)
    run_bytes = text[runs[:-1]]
    is_s_type = np.repeat(
        np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(runs)
    )
    position_in_run = concat_ranges(0, np.diff(runs)).astype(np.int32)
    prefixes = _prefixes(text, depth)

    s_buckets = _bucket_by_first_byte(text, np.flatnonzero(is_s_type))
    l_buckets = {int(text[-1]): [np.array([len(text) - 1])]}
    sorted_buckets = []
    for byte in np.flatnonzero(np.bincount(run_bytes)).tolist():
        parts = []
        if byte in l_buckets:
            parts.append(
                _induce_within_bucket(np.concatenate(l_buckets[byte]), position_in_run)
            )
        if byte in s_buckets:
            sort_keys = prefixes[s_buckets[byte]].view(f"V{depth}").ravel()
            parts.append(s_buckets[byte][np.argsort(sort_keys, kind="stable")])
        bucket = np.concatenate(parts)
        sorted_buckets.append(bucket)

        predecessors = bucket[bucket > 0] - 1
        for larger_byte, starts in _bucket_by_first_byte(
            text, predecessors[text[predecessors] > byte]
        ).items():
            l_buckets.setdefault(larger_byte, []).append(starts)
    return np.concatenate(sorted_buckets)


def adjacent_lcp_lengths(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair of suffixes, capped at ``depth``."""
    prefixes = _prefixes(text, depth)
    lcp_batches = [np.empty(0, np.int64)]
    for batch_start in range(0, len(suffixes) - 1, _COMPARISON_BATCH_SIZE):
        batch = prefixes[
            suffixes[batch_start : batch_start + _COMPARISON_BATCH_SIZE + 1]
        ]
        mismatch_mask = batch[:-1] != batch[1:]
        first_mismatch = mismatch_mask.argmax(axis=1)
        lcp_batches.append(
            np.where(
                (first_mismatch == 0) & ~mismatch_mask[:, 0], depth, first_mismatch
            )
        )
    return np.minimum(
        np.concatenate(lcp_batches), len(text) - np.maximum(suffixes[:-1], suffixes[1:])
    )


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)


def _bucket_by_first_byte(
    text: np.ndarray, starts: np.ndarray
) -> dict[int, np.ndarray]:
    """Group suffixes by their first byte, preserving their order within each bucket."""
    starts = starts[np.argsort(text[starts], kind="stable")]
    offsets = run_offsets(text[starts]).tolist()
    first_bytes = text[starts[offsets[:-1]]].tolist()
    return {
        byte: starts[start:end]
        for byte, start, end in zip(first_bytes, offsets, offsets[1:])
    }


def _induce_within_bucket(
    starts: np.ndarray, position_in_run: np.ndarray
) -> np.ndarray:
    """Induce the L-type order within one bucket: ``cX`` and ``cY`` are followed by ``ccX`` and ``ccY``, and so on."""
    shifts = concat_ranges(0, position_in_run[starts] + 1)
    return (np.repeat(starts, position_in_run[starts] + 1) - shifts)[
        np.argsort(shifts, kind="stable")
    ]
