"""Cache token ids per word to avoid tokenizing repeated words again."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cardmart.llm.words import binary_array, hash_spans

SLOTS = 1 << 21
MAX_STORED_BYTES = 48 << 20


class WordCache:
    """Direct-mapped cache of ``encode_words`` results, keyed by 64-bit word hash.

    A new word evicts the previous entry in its slot, and the cache is cleared when full.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text.

        ``split_mask`` flags the first byte of each word. No token may cross these boundaries.
        """
        if self._ids.nbytes > MAX_STORED_BYTES:
            self._forget()
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask)
        hashes = hash_spans(data, bounds[:-1], np.diff(bounds)).view(np.int64)
        cached_hashes, cache_idx = self._slots.take(hashes & (SLOTS - 1), axis=0).T

        if len(misses := np.flatnonzero((cached_hashes != hashes) | (cache_idx < 0))):
            new_keys, inverse = np.unique(hashes[misses], return_inverse=True)
            word_idx = np.empty(len(new_keys), np.int64)
            word_idx[inverse], cache_idx[misses] = misses, len(self._ids) + inverse
            self._slots[new_keys & (SLOTS - 1)] = np.stack(
                [new_keys, cache_idx[word_idx]], axis=1
            )
            new_ids = self._encode_words(binary_array(data, bounds).take(word_idx))
            self._ids = pa.concat_arrays([self._ids, new_ids])

        token_ids = self._ids.take(cache_idx)
        text_offsets = token_ids.offsets.take(np.searchsorted(bounds, offsets))
        return pa.ListArray.from_arrays(text_offsets, token_ids.values)

    def _forget(self) -> None:
        self._slots = np.full((SLOTS, 2), -1, np.int64)
        self._ids = pa.array([], pa.list_(pa.int32()))
