"""NumPy helpers for ragged arrays and 64-bit hashes.

A ragged array is a flat array of values plus `offsets`: row i is `values[offsets[i]:offsets[i+1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_FINAL_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans; empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[[0, size]] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def batch_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of `sizes` into contiguous batches that each total about `target_size`."""
    return np.split(
        np.arange(len(sizes)),
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)[1:-1],
    )


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any `[start, stop)` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric list column to values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair. `left` must hold hashes; `right` may be any non-negative integers."""
    mixed = left * _GOLDEN_GAMMA + np.asarray(right).astype(np.uint64, copy=False)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _FINAL_MULTIPLIER
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, using O(log(width)) doubling steps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
