"""Vectorized word splitting and hashing, operating directly on Arrow buffers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    parent_indices,
    concat_ranges,
    sum_lists,
)

WHITE_SPACE = b" \t\n\v\f\r"
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    lookup_table = bytes(value in members for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail = (
        blocks[starts[span] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - offsets, 8)]
    )
    hashes[long_spans] += sum_lists(mix(tail ^ mix(offsets)), n_tail_blocks)
    return mix(hashes + lengths.view(np.uint64))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored in order as byte spans."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        data, offsets = to_byte_buffers(texts)
        in_word = ~byte_isin(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            offsets,
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def windows(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.starts)) + parent_indices(self.per_text) * size
        padded_hashes = np.zeros(len(positions) + len(self.per_text) * size, np.uint64)
        padded_hashes[positions] = self.hashes()
        rolling_hashes = padded_hashes.copy()
        for step in range(1, size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes[:-step] += padded_hashes[step:]
        return mix(rolling_hashes[positions])
