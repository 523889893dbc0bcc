"""Weighted word shingles, their probability Jaccard similarity, and sketches that estimate it.

The sketch is ProbMinHash3 (Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for
the (probability) Jaccard similarity", 2020).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lookup_sorted,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    sum_lists,
)
from cardmart.llm.words import Words


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of each text in ascending order, weighted by frequency."""

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build shingles of ``size`` lowercased words. A shorter or empty text is one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        totals = np.maximum(words.per_text - size + 1, 1)
        windows = np.append(words.windows(size), np.uint64(0))
        first_words = np.where(
            words.per_text > 0, lengths_to_offsets(words.per_text)[:-1], -1
        )
        hashes = windows[concat_ranges(first_words, totals)]
        for text_hashes in np.split(hashes, np.cumsum(totals)[:-1]):
            text_hashes.sort()
        run_starts, weights = runs(parent_indices(totals), hashes)
        offsets = np.searchsorted(run_starts, lengths_to_offsets(totals))
        return cls(hashes[run_starts], weights, offsets[:-1], np.diff(offsets), totals)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per text, equal for texts with the same weighted shingles."""
        weights = self.weights.view(np.uint64)
        weighted_hashes = [self.hashes * weights, mix(self.hashes) * weights]
        return np.stack(
            [sum_lists(hashes, self.per_text) for hashes in weighted_hashes], axis=1
        )

    def sketches(self, n_slots: int) -> np.ndarray:
        """Return the hash of the shingle with the earliest arrival time for each text and slot.

        Each shingle generates arrivals at random slots, seeded only by its hash, at a rate equal
        to its weight. It stops once it can no longer lower any slot's minimum. The chance that
        two texts match in a slot equals their probability Jaccard similarity.
        """
        text_idx = parent_indices(self.per_text)
        min_times = np.full((len(self.totals), n_slots), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        n_arrivals = np.zeros(len(text_idx), np.int64)
        time_limit = n_slots * np.log(n_slots) / self.totals
        active = np.arange(len(text_idx))
        while len(active):
            n_needed = np.ceil(
                time_limit[text_idx[active]] * self.weights[active]
            ).astype(np.int64)
            n_new = np.maximum(n_needed - n_arrivals[active], 1)
            shingle_idx = np.repeat(active, n_new)
            slot, time = _arrivals(
                self.hashes[shingle_idx],
                concat_ranges(n_arrivals[active], n_new),
                n_slots,
            )
            flat_idx = text_idx[shingle_idx] * n_slots + slot
            time = time / self.weights[shingle_idx]
            np.minimum.at(min_times.ravel(), flat_idx, time)
            min_idx = np.flatnonzero(time == min_times.ravel()[flat_idx])
            signatures.ravel()[flat_idx[min_idx]] = self.hashes[shingle_idx[min_idx]]

            n_arrivals[active] += n_new
            stop_time = min_times.max(axis=1)
            time_limit = np.minimum(stop_time, time_limit + n_slots / self.totals)
            active = active[
                n_arrivals[active] / self.weights[active] < stop_time[text_idx[active]]
            ]
        return signatures

    def similarities(self, row: int, others: np.ndarray) -> np.ndarray:
        """Compute the exact probability Jaccard similarity of text ``row`` to each of ``others``.

        This is the sum, over shared shingles i, of 1 / (sum over all j of max(x_j/x_i, y_j/y_i)).
        When sorted by x/y, the maximum is the y term before i and the x term from i onwards.
        """
        row_slice = slice(self.starts[row], self.starts[row] + self.per_text[row])
        other_shingles = concat_ranges(self.starts[others], self.per_text[others])
        x = lookup_sorted(
            self.hashes[row_slice], self.weights[row_slice], self.hashes[other_shingles]
        )
        shared = np.flatnonzero(x)
        x, y = x[shared], self.weights[other_shingles[shared]]
        pair_idx = parent_indices(self.per_text[others])[shared]
        order = np.lexsort((x / y, pair_idx))
        x, y = x[order], y[order]

        run_starts = np.repeat(*runs(pair_idx))
        x_prefix, y_prefix = (
            sums[:-1] - sums[run_starts]
            for sums in (lengths_to_offsets(x), lengths_to_offsets(y))
        )
        y_unmatched = self.totals[others] - np.bincount(pair_idx, y, len(others))
        denominator = (self.totals[row] - x_prefix) / x + (
            y_unmatched[pair_idx] + y_prefix
        ) / y
        return np.bincount(pair_idx, 1 / denominator, len(others))


def _arrivals(
    hashes: np.ndarray, arrival_idx: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return arrival slots and times at rate 1, with one truncated exponential per time unit."""
    bits = mix(hashes + arrival_idx.view(np.uint64) * GOLDEN_RATIO_64).view(np.int64)
    slot = (bits & 0xFFFFFF) * n_slots >> 24
    uniform = (bits >> 24) * 2.0**-40 + 0.5
    return slot, arrival_idx + np.log1p(-uniform / n_slots) / np.log1p(-1 / n_slots)
