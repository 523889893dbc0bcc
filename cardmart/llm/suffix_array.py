"""Find all occurrences of many short patterns in a text using a suffix array."""

import numpy as np

from cardmart.llm.arrays import parent_indices, concat_ranges, runs

# This byte never occurs in valid UTF-8, so it can safely delimit concatenated texts.
SEPARATOR = 0xFF


def suffix_array(text: np.ndarray, max_depth: int) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The text must end in a separator.

    Suffixes are compared only as far as a pattern can match: ``max_depth`` bytes, or up to a
    separator. Each pass breaks remaining ties using the next eight bytes.
    """
    prefixes = _uint64_prefixes(text)
    separators = np.flatnonzero(text == SEPARATOR)
    bytes_to_separator = np.repeat(
        separators, np.diff(separators, prepend=-1)
    ) - np.arange(len(text))

    suffixes = np.arange(len(text))
    tied_idx = np.arange(len(text))
    tie_groups = np.zeros(len(text), np.int8)
    for offset in range(0, max_depth, 8):
        keys = prefixes[suffixes[tied_idx] + offset].astype(np.uint64)
        order = np.lexsort((keys, tie_groups)) if offset else np.argsort(keys)
        suffixes[tied_idx] = suffixes[tied_idx[order]]
        _, sizes = runs(tie_groups, keys[order])
        still_tied = np.repeat(sizes > 1, sizes) & (
            bytes_to_separator[suffixes[tied_idx]] >= offset + 8
        )
        tied_idx = tied_idx[still_tied]
        tie_groups = parent_indices(sizes)[still_tied]
    return suffixes


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's pattern index and position. Pattern i is ``patterns[i, :lengths[i]]``."""
    suffixes = suffix_array(text, patterns.shape[1])
    prefixes = _uint64_prefixes(text)
    starts = np.zeros(len(patterns), np.int64)
    ends = np.where(lengths > 0, len(text), 0)
    padded = np.pad(patterns, [(0, 0), (0, -patterns.shape[1] % 8)])
    in_pattern = np.arange(padded.shape[1]) < lengths[:, None]
    min_keys, max_keys = (
        np.where(in_pattern, padded, fill).view(">u8") for fill in (0x00, 0xFF)
    )

    def bisect(
        active_patterns: np.ndarray, step: int, targets: np.ndarray
    ) -> np.ndarray:
        low = starts[active_patterns]
        high = ends[active_patterns]
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_less = prefixes[suffixes[middle] + 8 * step] < targets[pending]
            low[pending[is_less]] = middle[is_less] + 1
            high[pending[~is_less]] = middle[~is_less]
        return low

    for step in range(min_keys.shape[1]):
        active_patterns = np.flatnonzero((lengths > 8 * step) & (starts < ends))
        bounds = min_keys[active_patterns, step], max_keys[active_patterns, step] + 1
        starts[active_patterns], ends[active_patterns] = [
            bisect(active_patterns, step, bound) for bound in bounds
        ]
    return parent_indices(ends - starts), suffixes[concat_ranges(starts, ends - starts)]


def _uint64_prefixes(text: np.ndarray) -> np.ndarray:
    """Return the eight bytes from each position as a big-endian uint64, preserving sort order."""
    return np.ndarray(len(text), ">u8", np.pad(text, (0, 8)), strides=(1,))
