"""NumPy and Arrow helpers for processing a single batch within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``lengths`` to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position in that segment, given segment ``lengths``."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - offsets_of(lengths)[segment_ids]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, giving zero for empty ones. The segments must cover all of ``values``."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def lookup_indices(values, value_set) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def span_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a length-``size`` mask of positions in spans of ``width`` at distinct ``starts``."""
    deltas = np.zeros(size + 2 * width, np.int32)
    deltas[starts + width] += 1
    deltas[starts + 2 * width] -= 1
    return np.cumsum(deltas, dtype=np.int32)[width : width + size] > 0


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight exceeds ``limit`` by at most their last element."""
    boundaries = run_offsets(offsets_of(weights)[:-1] // limit)
    return map(slice, boundaries[:-1].tolist(), boundaries[1:].tolist())


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def bytes_array(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from the bytes of each segment of ``data``."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def flatten_lists(lists) -> np.ndarray:
    """Flatten ``lists`` into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists) -> np.ndarray:
    """Return the length of each list, or zero for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def release_memory() -> None:
    """Release unused Arrow pool memory to the operating system.

    A Python worker outlives its task and would otherwise retain its peak allocation while idle,
    competing with stages that need the full JVM heap.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
