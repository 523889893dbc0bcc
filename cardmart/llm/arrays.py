"""NumPy helpers for hashing, ragged arrays and sorted lookups."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across the given 64-bit columns."""
    first, *rest = columns
    hashes = mix(first)
    for column in rest:
        hashes = mix(hashes ^ column.view(np.uint64))
    return hashes.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus a final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list in the flattened ``values`` array. Empty lists sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(lengths), dtype)
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=dtype
    )
    return sums


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a representative index and the sums of ``values`` per key, in ascending key order."""
    order = np.argsort(keys)
    starts, lengths = runs(keys[order])
    return order[starts], *(sum_lists(column[order], lengths) for column in values)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default=0
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or ``default``."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def find_indices(
    keys: np.ndarray | pa.ChunkedArray, query_keys: np.ndarray
) -> np.ndarray:
    """Return each query key's index in ``keys``, which need not be sorted, or -1 if missing."""
    return pc.index_in(query_keys, pa.array(np.asarray(keys))).fill_null(-1).to_numpy()
