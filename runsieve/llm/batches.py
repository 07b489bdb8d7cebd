"""Convert between Arrow batches and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, with 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most their last item."""
    starts = np.flatnonzero(np.diff(start_offsets(sizes) // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches on row boundaries so that each holds about ``max_bytes`` in ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]
            # Otherwise Arrow's pool retains freed memory that NumPy and Python cannot reuse.
            pa.default_memory_pool().release_unused()


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack a flat array into a binary column with ``lengths[i]`` values in row ``i``."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``to_binary`` column into a flat array and the number of values in each row."""
    sizes = byte_lengths(column)
    itemsize = np.dtype(dtype).itemsize
    if not sizes.any():
        return np.empty(0, dtype), sizes
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start = np.frombuffer(offsets, np.int64, column.offset + 1)[-1]
    return np.frombuffer(data, dtype, sizes.sum() // itemsize, start), sizes // itemsize
