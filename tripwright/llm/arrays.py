"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixer; every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_lists(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each list of numbers or matrix rows. Empty lists sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    sums[sizes > 0] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    return sums


def distinct_lists(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate 32-bit integers within each group and return the list sizes and flattened values."""
    pairs = np.sort(group_ids << 32 | values.astype(np.uint32))
    pairs = pairs[run_start_mask(pairs)]
    return np.bincount(pairs >> 32, minlength=n_groups), pairs.astype(np.int32)


def scatter_sum(indices: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add ``rows`` at the given row indices into a zero matrix with ``n_rows`` rows."""
    width = rows.shape[1]
    flat_indices = indices[:, None] * width + np.arange(width)
    return (
        np.bincount(flat_indices.ravel(), rows.ravel(), n_rows * width)
        .reshape(n_rows, width)
        .astype(rows.dtype, copy=False)
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run, i.e. differ from the previous element in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    run_starts = np.flatnonzero(is_start)
    return run_starts, np.diff(run_starts, append=len(is_start))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in the array."""
    return pd.Series(values, copy=False).duplicated(keep=False).to_numpy()


def has_earlier_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that also occur earlier in the array."""
    return pd.Series(values, copy=False).duplicated().to_numpy()


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open intervals per group. The result is sorted by group and start."""
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    is_start = run_start_mask(groups)
    group_offsets = np.cumsum(is_start) * (int(ends.max(initial=0)) + 1)
    is_start[1:] = (starts + group_offsets)[1:] > np.maximum.accumulate(
        ends + group_offsets
    )[:-1]
    run_starts = np.flatnonzero(is_start)
    return groups[run_starts], starts[run_starts], np.maximum.reduceat(ends, run_starts)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_32_MASK).view(np.int64)


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list sizes and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the list sizes and flattened values of an Arrow list array. Null lists are treated as empty."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        combined.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        combined.flatten(),
    )
