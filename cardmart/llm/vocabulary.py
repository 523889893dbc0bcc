"""Corpus word counts and distributed count lookups.

Every task receives a bounded number of the most frequent words. Counts for all other words are
requested in blocks from the partitioned vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import (
    lookup_sorted,
    mix,
    lengths_to_offsets,
    find_indices,
    runs,
)
from cardmart.llm.batches import slice_batches
from cardmart.llm.blocks import (
    BLOCK_SCHEMA,
    group_by_partition,
    partition_into_blocks,
    unpack_all,
)
from cardmart.llm.words import Words

# Words are negative hashes. This sentinel ends every text and pads the context of its first words.
BOUNDARY = -1
# Skew limit: the tokens following any one word may fill roughly this fraction of a partition.
MAX_WORD_SHARE = 0.25
READ_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """Maps words to integer codes and n-grams to partitions.

    Frequent words are encoded by rank, which compresses well, and rare words by hash.
    """

    words: np.ndarray
    ranks: np.ndarray
    counts_by_rank: np.ndarray
    n_tokens: int
    partitions: int

    @classmethod
    def of(
        cls, vocab_df: DataFrame, max_words: int, n_tokens: int, n_partitions: int
    ) -> "Lexicon":
        top_words = vocab_df.orderBy(F.desc("count"), "word").limit(max_words).toArrow()
        words = top_words["word"].to_numpy()
        counts = top_words["count"].to_numpy()
        ranks = np.argsort(words).astype(np.int32)
        return cls(words[ranks], ranks, counts, n_tokens, n_partitions)

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram codes (each token, then its context, nearest first) and tokens per text."""
        tokens, tokens_per_text = tokenise(texts)
        encoded = pa.array(tokens).dictionary_encode()
        codes = np.empty((order, len(tokens)), np.int64)
        codes[0] = self._codes(encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        for lag in range(1, order):
            codes[lag] = np.roll(codes[lag - 1], 1)
            codes[lag, lengths_to_offsets(tokens_per_text)[:-1]] = codes[0, -1]
        return codes, tokens_per_text

    def parts(self, ngrams: np.ndarray) -> np.ndarray:
        first_partition, n_splits = self.parts_after(ngrams[1])
        return (
            first_partition + mix(ngrams[0]).view(np.int64) % n_splits
        ) % self.partitions

    def parts_after(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first partition and partition count for the tokens following each word."""
        counts = np.append(self.counts_by_rank, 1)[np.maximum(codes, -1)]
        n_splits = np.ceil(
            counts * (self.partitions / MAX_WORD_SHARE / max(self.n_tokens, 1))
        )
        first_partition = mix(codes).view(np.int64) % self.partitions
        return first_partition, np.minimum(n_splits, self.partitions).astype(np.int64)

    def ask(self, partition_ids: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        """Build blocks of rare-word count requests, deduplicated per requesting partition."""
        requests = np.stack([codes[codes < 0], partition_ids[codes < 0]])
        requests = requests[:, np.lexsort(requests)]
        requests = requests[:, runs(*requests)[0]]
        return partition_into_blocks(requests[0] % self.partitions, requests)

    def answer(self, requests_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
        """Return blocks of words and counts in ``rare_words`` for each requesting partition."""

        def lookup_counts(requests: pa.Table, vocab: pa.Table) -> pa.Table:
            words, partition_ids = unpack_all(requests["block"], 2)
            counts = np.append(vocab["count"], 0)[find_indices(vocab["word"], words)]
            return pa.table(partition_into_blocks(partition_ids, [words, counts]))

        keyed_vocab_df = vocab_df.withColumn(
            "part", F.pmod("word", F.lit(self.partitions)).cast("int")
        )
        cogrouped = group_by_partition(requests_df, self.partitions).cogroup(
            group_by_partition(keyed_vocab_df, self.partitions)
        )
        return cogrouped.applyInArrow(lookup_counts, BLOCK_SCHEMA).withColumnRenamed(
            "block", "rare_words"
        )

    def counts(self, codes: np.ndarray, responses: pa.ChunkedArray) -> np.ndarray:
        """Return each word's count, using the partition's lookup responses for rare words."""
        words, rare_counts = unpack_all(responses, 2)
        counts = np.append(self.counts_by_rank, 0)[np.maximum(codes, -1)]
        counts[codes < 0] = rare_counts[find_indices(words, codes[codes < 0])]
        return counts

    def _codes(self, words: np.ndarray) -> np.ndarray:
        order = np.argsort(words)
        ranks = np.empty_like(words)
        ranks[order] = lookup_sorted(self.words, self.ranks, words[order], -1)
        return np.where(ranks >= 0, ranks, words)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased word hashes, with ``BOUNDARY`` after each text, and tokens per text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes().view(np.int64) | np.iinfo(np.int64).min
    return (
        np.insert(hashes, lengths_to_offsets(words.per_text)[1:], BOUNDARY),
        words.per_text + 1,
    )


def count_words(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``word``, including the end-of-text token."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, READ_BATCH_BYTES):
            words, counts = np.unique(tokenise(batch["text"])[0], return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts_df = df.mapInArrow(count_per_batch, "word long, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
