"""A faster byte-level BPE encoder that produces the same ids as the ``tokenizers`` library.

Texts are split at guaranteed pre-tokenizer boundaries, and each word is encoded once and cached.
Short words in scripts with stable Unicode categories use ``tiktoken`` with the same merges, which
is six times as fast. Words the two libraries might tokenize differently fall back to ``tokenizers``.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardmart.llm.arrays import lengths_to_offsets, sum_lists
from cardmart.llm.word_cache import WordCache
from cardmart.llm.words import to_byte_buffers, byte_isin

# Pre-tokenization regex that byte-level tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# All possible UTF-8 lead bytes of whitespace characters.
SPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Lead bytes of U+0800 and above, where character categories can differ between Unicode versions.
LATE_LEAD_BYTES = bytes(range(0xE0, 0x100))
MAX_PLAIN_WORD_LENGTH = 64
WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class BytePairModel:
    """A tokenizer definition and its tokens, ranked by merge order."""

    definition: str
    ranks: dict[bytes, int]
    id_of_rank: np.ndarray
    bytes_per_id: np.ndarray

    @classmethod
    def load(cls, path: str) -> "BytePairModel":
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = tokenizer.pre_tokenizer
        splits_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        if (
            not splits_words
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                f"Not a byte-level tokenizer that leaves the text as it is: {path}"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()

        # The alphabet maps visible bytes to themselves and the rest to code points from U+0100 up.
        alphabet = sorted(ByteLevel.alphabet())
        remapped_bytes = (byte for byte in range(256) if chr(byte) not in alphabet)
        char_to_byte = {
            ord(char): ord(char) if char < "Ā" else next(remapped_bytes)
            for char in alphabet
        }
        definition = tokenizer.to_str()
        vocab = tokenizer.get_vocab()
        merged_tokens = map("".join, json.loads(definition)["model"]["merges"])
        tokens = list(dict.fromkeys([*alphabet, *merged_tokens]))
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): i
            for i, token in enumerate(tokens)
        }

        bytes_per_id = np.zeros(max(vocab.values()) + 1, np.int32)
        bytes_per_id[list(vocab.values())] = list(map(len, vocab))
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            bytes_per_id[token_id] = len(added_token.content.encode())
        return cls(
            definition,
            ranks,
            np.array([vocab[t] for t in tokens], np.int32),
            bytes_per_id,
        )


class BytePairEncoder:
    """Per-task BPE encoder with a word cache."""

    def __init__(self, model: BytePairModel):
        self._model, self._cache = model, WordCache(self._encode_words)
        self._general = Tokenizer.from_str(model.definition)
        self._fast = Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=model.ranks, special_tokens={}
        )
        added_tokens = self._general.get_added_tokens_decoder().values()
        self._unusual_bytes = LATE_LEAD_BYTES + bytes(
            token.content.encode()[0] for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffers(texts)
        return self._cache.encode(data, offsets, _word_starts(data, offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffers(words)
        lengths = np.diff(offsets)
        use_fast_path = _word_starts(data, offsets)[offsets[:-1]] & (
            lengths <= MAX_PLAIN_WORD_LENGTH
        )
        use_fast_path &= sum_lists(byte_isin(data, self._unusual_bytes), lengths) == 0

        fast_path_text = data[np.repeat(use_fast_path, lengths)].tobytes().decode()
        ids = [
            self._model.id_of_rank[
                self._fast.encode_to_numpy(fast_path_text, disallowed_special=())
            ]
        ]
        fallback_words = words.filter(~use_fast_path).cast(pa.large_string())
        for start in range(0, len(fallback_words), WORDS_PER_CALL):
            batch = fallback_words.slice(start, WORDS_PER_CALL).to_pylist()
            [encoded] = self._general.encode_batch_fast(
                [batch], True, add_special_tokens=False
            )
            ids.append(encoded.ids)

        ids = np.concatenate(ids, dtype=np.int32)
        order = np.argsort(~use_fast_path, kind="stable")
        byte_offsets = lengths_to_offsets(self._model.bytes_per_id[ids])
        ids_per_word = pa.ListArray.from_arrays(
            byte_offsets.searchsorted(lengths_to_offsets(lengths[order])), ids
        )
        return ids_per_word.take(np.argsort(order, kind="stable"))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed, in the same text, by a byte that cannot start whitespace."""
    is_start = data == ord(" ")
    is_start[:-1] &= ~byte_isin(data[1:], SPACE_LEAD_BYTES)
    is_start[offsets[offsets > 0] - 1] = False
    return is_start
