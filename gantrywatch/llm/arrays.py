"""Vectorized NumPy and Arrow helpers that let tasks process batches of rows instead of individual bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes, excluding each slice's last element, sum to less than ``limit``."""
    batch_offsets = run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, batch_offsets, batch_offsets[1:])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a batch or table column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a NumPy array."""
    return as_array(column).to_numpy(zero_copy_only=False)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and the offsets of its values."""
    array = as_array(column.cast(pa.large_binary()))
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened elements and list offsets. Null lists are treated as empty."""
    array = as_array(column)
    return array.flatten(), sizes_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, split at the given element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_by_bucket(
    buckets: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Group values into one row of list columns per ``bucket``, which shuffles much faster than many small rows."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    list_columns = {
        name: list_column(values.take(order), offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def single_row_list_column(values: np.ndarray | pa.Array) -> pa.Array:
    """Build a single-row list column containing all the values."""
    return list_column(values, np.array([0, len(values)]))
