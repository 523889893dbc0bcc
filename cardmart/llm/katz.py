"""Train a word n-gram model with Katz back-off, stored as hash-partitioned tables.

Follows Katz, "Estimation of probabilities from sparse data for the language model component of a
speech recognizer", 1987, without pruning. N-grams are partitioned by their second-to-last word, so
all data needed to score a token is co-located. To limit skew, n-grams whose partition key is a
frequent word are spread over several partitions by their last word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import hash_rows, find_indices, runs, sum_lists
from cardmart.llm.batches import make_batch_builder, slice_batches, text_or_empty
from cardmart.llm.blocks import (
    BLOCK_SCHEMA,
    group_by_partition,
    partition_into_blocks,
    pack,
    unpack,
    unpack_all,
)
from cardmart.llm.vocabulary import READ_BATCH_BYTES, Lexicon, count_words
from cardmart.operators.joins import lookup_join, union_by_name
from cardmart.session import configured, get_shuffle_partitions
from cardmart.sources.scratch import stage

# Counts up to this threshold are discounted; higher counts are used unchanged.
MAX_DISCOUNTED = 5
# Absolute discount applied when the Good-Turing estimate is unusable.
FALLBACK_DISCOUNT = 0.5
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz model: three tables and the summary statistics that every task needs.

    ``vocabulary`` holds each ``word`` and its ``count``. ``ngrams`` holds one block of counts per
    ``part``. ``contexts`` holds, per ``part``, each ``context`` with its normalizing ``total`` and
    back-off ``weight``. ``discounts`` has one row per order, starting at 1, with the amount to
    subtract from each small count.
    """

    vocabulary: DataFrame
    ngrams: DataFrame
    contexts: DataFrame
    lexicon: Lexicon
    discounts: np.ndarray
    n_words: int
    unigram_total: int
    unknown_share: float

    @property
    def order(self) -> int:
        return len(self.discounts)


def train_katz(
    documents: DataFrame,
    order: int = 2,
    tokens_per_partition: int = 1 << 21,
    max_frequent_words: int = 1 << 20,
) -> KatzModel:
    """Train a Katz model on all n-grams of each full ``text``, treating null as empty.

    For every context, the probabilities of the known words and a single unknown word sum to 1.
    If discounting reserves no mass for unseen words, the context's total is incremented by one.

    Each partition holds the n-grams of about ``tokens_per_partition`` tokens, and the
    ``max_frequent_words`` most frequent words are sent to every task. Neither affects results.
    """
    if order < 2:
        raise ValueError("A back-off model needs an order of at least 2")
    texts = documents.select(text_or_empty())
    vocabulary = _stage_table(count_words(texts))
    histogram_aggs = [
        F.count_if(F.col("count") == count) for count in range(MAX_DISCOUNTED + 2)
    ]
    n_words, n_tokens, unigram_histogram = vocabulary.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0)), F.array(histogram_aggs)
    ).first()

    n_partitions = max(
        n_tokens // tokens_per_partition + 1, get_shuffle_partitions(texts.sparkSession)
    )
    lexicon = Lexicon.of(vocabulary, max_frequent_words, n_tokens, n_partitions)

    ngrams = _stage_table(_count_ngrams(texts, lexicon, order))
    histogram_sums = [
        F.sum(F.col("seen")[i]) for i in range((order - 1) * len(unigram_histogram))
    ]
    counts_of_counts = unigram_histogram + [
        count or 0 for count in ngrams.agg(*histogram_sums).first()
    ]
    discounts = np.array(
        [
            good_turing_discounts(histogram)
            for histogram in np.reshape(counts_of_counts, (order, -1))
        ]
    )

    reserved_mass = float(discounts[0] @ unigram_histogram)
    unigram_total = n_tokens + (reserved_mass == 0)
    contexts = _compute_backoff_weights(
        ngrams, vocabulary, lexicon, discounts, unigram_total
    )
    tables = vocabulary, ngrams.select("part", "block"), _stage_table(contexts)
    unknown_prob = (reserved_mass or 1) / unigram_total
    return KatzModel(*tables, lexicon, discounts, n_words, unigram_total, unknown_prob)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the amount to subtract from each count, given the number of n-grams with that count."""
    counts_of_counts = np.asarray(counts_of_counts, float)
    counts = np.arange(1, MAX_DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        adjusted = (
            (counts + 1) * counts_of_counts[counts + 1] / counts_of_counts[counts]
        )
        discounts = (counts - adjusted) / (
            1 - (MAX_DISCOUNTED + 1) * counts_of_counts[-1] / counts_of_counts[1]
        )
    return np.pad(
        np.where((discounts > 0) & (discounts < counts), discounts, FALLBACK_DISCOUNT),
        1,
    )


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts.take(counts, mode="clip")


def iter_ngrams_by_order(table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a partition's n-grams and their counts for each order, starting at 2."""
    grams, counts = table[:-1], table[-1]
    for order in range(2, len(grams)):
        yield _merge_counts(grams[:order], counts)
    yield grams, counts


def _merge_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, sorted by context, and their summed counts."""
    sort_indices = np.lexsort(grams)
    grams = grams.take(sort_indices, axis=1)
    starts, lengths = runs(*grams)
    return grams.take(starts, axis=1), sum_lists(counts[sort_indices], lengths)


def _stage_table(df: DataFrame) -> DataFrame:
    """Stage a table and clean up its shuffle files eagerly, since they are never read again."""
    with configured(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return stage(df)


def _count_ngrams(texts: DataFrame, lexicon: Lexicon, order: int) -> DataFrame:
    """Count n-grams into one block per partition, with a histogram of small counts per order."""
    schema = f"{BLOCK_SCHEMA}, seen array<long>"
    build_batch = make_batch_builder(schema)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, READ_BATCH_BYTES):
            grams, _ = lexicon.grams(batch["text"], order)
            grams, counts = _merge_counts(grams, np.ones(grams.shape[1], np.int64))
            yield partition_into_blocks(lexicon.parts(grams), [*grams, counts])

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        partial_counts = unpack_all(blocks["block"], order + 1)
        table = np.vstack(_merge_counts(partial_counts[:-1], partial_counts[-1]))
        n_bins = MAX_DISCOUNTED + 2
        histograms = [
            np.bincount(counts[counts < n_bins], minlength=n_bins)
            for _, counts in iter_ngrams_by_order(table)
        ]
        return pa.table(
            build_batch(
                [blocks["part"][0].as_py()], [pack(table)], [np.hstack(histograms)]
            )
        )

    return group_by_partition(
        texts.mapInArrow(count_batches, BLOCK_SCHEMA), lexicon.partitions
    ).applyInArrow(merge_blocks, schema)


def _compute_backoff_weights(
    ngrams: DataFrame,
    vocabulary: DataFrame,
    lexicon: Lexicon,
    discounts: np.ndarray,
    unigram_total: int,
) -> DataFrame:
    """Compute each context's weight: reserved mass divided by its unseen words' lower-order mass."""
    partial_sums = _sum_contexts(ngrams, vocabulary, lexicon, discounts).groupBy(
        "context"
    )
    pseudocount = (F.sum("freed") == 0).cast("int")
    contexts = partial_sums.agg(
        *(F.max(name).alias(name) for name in ("shorter", "first_part", "splits")),
        (F.sum("total") + pseudocount).alias("total"),
        (F.sum("freed") + pseudocount).alias("freed"),
        F.sum("lower").alias("lower"),
    )

    lower_total: Column = F.lit(unigram_total)
    if len(discounts) > 2:
        contexts = _stage_table(contexts)
        totals = contexts.select("context", "total").toDF("shorter", "lower_total")
        contexts = lookup_join(contexts, totals, "shorter", "left")
        lower_total = F.coalesce("lower_total", lower_total)
    weight = (
        F.col("freed") / F.col("total") * lower_total / (lower_total - F.col("lower"))
    )
    partition_ids = F.sequence("first_part", F.col("first_part") + F.col("splits") - 1)
    replicated = contexts.select(
        F.explode(partition_ids).alias("part"),
        "context",
        "total",
        weight.alias("weight"),
    )
    return replicated.withColumn("part", F.col("part") % lexicon.partitions)


def _sum_contexts(
    ngrams: DataFrame, vocabulary: DataFrame, lexicon: Lexicon, discounts: np.ndarray
) -> DataFrame:
    """Sum the counts, discounts and discounted lower-order counts per partition and context."""
    schema = (
        "context long, shorter long, first_part long, splits long, "
        "total long, freed double, lower double"
    )
    build_batch = make_batch_builder(schema)

    def build_word_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, block in zip(batch["part"].to_numpy(), batch["block"]):
                words = unpack(block, len(discounts) + 1)[0]
                yield lexicon.ask(np.full(len(words), partition_id), words)

    def aggregate_partition(blocks: pa.Table) -> pa.Table:
        table = unpack_all(blocks["block"], len(discounts) + 1)
        results = []
        lower_order = None
        for (grams, counts), order_discounts in zip(
            iter_ngrams_by_order(table), discounts[1:]
        ):
            starts, lengths = runs(*grams[1:])
            context, discounted = grams[1:, starts], apply_discounts(
                counts, order_discounts
            )
            if lower_order is None:
                lower_counts = apply_discounts(
                    lexicon.counts(grams[0], blocks["rare_words"]), discounts[0]
                )
                backoff_context = pa.nulls(len(starts))
            else:
                lower_counts = lower_order[1][
                    find_indices(hash_rows(lower_order[0]), hash_rows(grams[:-1]))
                ]
                backoff_context = hash_rows(context[:-1])
            sums = (
                sum_lists(values, lengths)
                for values in (counts, counts - discounted, lower_counts)
            )
            results.append(
                build_batch(
                    hash_rows(context),
                    backoff_context,
                    *lexicon.parts_after(context[0]),
                    *sums,
                )
            )
            lower_order = grams, discounted
        return pa.Table.from_batches(results)

    blocks = ngrams.select("part", "block")
    rare_word_counts = lexicon.answer(
        blocks.mapInArrow(build_word_requests, BLOCK_SCHEMA), vocabulary
    )
    return group_by_partition(
        union_by_name([blocks, rare_word_counts]), lexicon.partitions
    ).applyInArrow(aggregate_partition, schema)
