"""Helpers for size-bounded Arrow batches and ragged arrays (flat values plus a length per row)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

# Fixed cost added to each row's size, so that batches of empty values are also bounded.
_ROW_OVERHEAD = 32


def rebatch_by_size(
    batches: Batches, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where the size of `column` reaches `limit`.

    Strings and binaries are measured in bytes, lists in elements.
    """
    pending, remaining = [], limit
    for batch in batches:
        offsets = lengths_to_offsets(get_lengths(batch[column]) + _ROW_OVERHEAD)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], limit
    if pending:
        yield pa.concat_batches(pending)
    # Spark reuses the worker for later tasks, so do not hold on to this task's peak memory.
    pa.default_memory_pool().release_unused()


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each ending at the row where its total cost reaches `limit`."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = min(
            int(np.searchsorted(cumulative_costs, cumulative_costs[start] + limit)),
            len(costs),
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `lengths[i]` consecutive integers starting at `starts[i]`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    dtype = values.dtype if values.dtype.itemsize == 8 else np.int64
    sums = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def get_lengths(array: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary, or the element count of each list."""
    return np.diff(_get_offsets(array))


def get_value_bytes(array: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    offsets = _get_offsets(array)
    return np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def _get_offsets(array: pa.Array) -> np.ndarray:
    if not len(array):
        return np.zeros(1, np.int64)
    dtype = np.int64 if str(array.type).startswith("large_") else np.int32
    raw_offsets = np.frombuffer(
        array.buffers()[1], dtype, array.offset + len(array) + 1
    )
    return raw_offsets[array.offset :].astype(np.int64)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array whose row i holds the raw bytes of the next `lengths[i]` values."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array whose row i holds the next `lengths[i]` values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_numpy(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a NumPy array, copying only when necessary."""
    return array.to_numpy(zero_copy_only=False)
