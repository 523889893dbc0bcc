"""Perplexity under interpolated modified Kneser-Ney models of byte n-grams, one per language.

Spark counts the n-grams of all texts and derives continuation counts, discounts and back-off
weights (Chen and Goodman, "An empirical study of smoothing techniques", 1998). For scoring, the
model is split into size-limited shards. A shard is a sorted array of hashes with an array of
values, and is broadcast for one pass over the texts, which are never shuffled.

The symbols are bytes, so no language needs a tokenizer, and model size depends on the number of
distinct n-grams rather than on corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.rows import struct_array
from cardmart.llm.arrays import (
    lookup_sorted,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    sum_lists,
)
from cardmart.llm.batches import (
    make_batch_builder,
    document_key,
    slice_batches,
    text_or_empty,
    with_computed_columns,
)
from cardmart.llm.memory import map_batches, limit_batch_size
from cardmart.llm.words import to_byte_buffers
from cardmart.operators.joins import lookup_join, union_by_name
from cardmart.sources.scratch import stage

# This byte never occurs in UTF-8. It marks the end of each text and pads the initial context.
BOUNDARY = 0xFF
SYMBOLS = 256
MAX_ORDER = 7
# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Entries are hashed into this many slots by language and preceding byte. A shard is a slot range.
SLOTS = 1 << 16
UNIGRAM_SLOT = -1
READ_BATCH_BYTES = 4 << 20
# Relative tolerance that keeps floating-point error from rounding a sum up to the next integer.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, stored as a table of ``slot``, ``language``, ``entry`` and ``value``.

    For an n-gram, ``entry`` packs its bytes after a leading 1 and ``value`` is its discounted
    probability. A context uses the same encoding negated, and ``value`` is its back-off weight.
    """

    table: DataFrame
    order: int


def train_kneser_ney(
    documents: DataFrame, order: int = 4, weight: Column | float = 1.0
) -> KneserNeyModel:
    """Train one model per ``lang`` on each full ``text``. A null ``lang`` gets its own model.

    Each n-gram occurrence contributes its text's ``weight``. Totals are rounded up so that n-grams
    with fractional counts are not lost.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    with limit_batch_size(documents.sparkSession):
        counts_by_level = [
            stage(_count_ngrams(documents, order, weight)).withColumn(
                "level", F.lit(order)
            )
        ]
    for level in range(order - 1, 0, -1):
        suffix = (F.col("gram") % SYMBOLS**level).alias("gram")
        continuations = counts_by_level[-1].groupBy("language", suffix).count()
        counts_by_level.append(continuations.withColumn("level", F.lit(level)))
    counts = stage(union_by_name(counts_by_level))

    discount = F.col("discounts")[F.least("count", F.lit(3)) - 1]
    entry = F.expr("shiftleft(1L, 8 * level) + gram")
    context = F.shiftright(entry, 8)
    # Window partitions stay small: each has at most one row per symbol.
    context_window = Window.partitionBy("language", context)
    total = F.sum("count").over(context_window)
    reserved_mass = F.sum(discount).over(context_window)
    is_first = F.col("gram") == F.min("gram").over(context_window)
    ngram_fields = {"entry": entry, "value": (F.col("count") - discount) / total}
    context_fields = {
        "entry": -context,
        "value": F.when(is_first, reserved_mass / total),
    }
    slot = F.pmod(F.hash("language", context % SYMBOLS), F.lit(SLOTS))
    estimates = lookup_join(counts, _discounts(counts), ["language", "level"]).select(
        F.when(F.col("level") == 1, UNIGRAM_SLOT).otherwise(slot).alias("slot"),
        "language",
        struct_array([ngram_fields, context_fields]).alias("entries"),
    )
    table = estimates.select("slot", "language", F.inline("entries")).dropna(
        subset="value"
    )
    return KneserNeyModel(stage(table), order)


def compute_perplexities(
    documents: DataFrame, model: KneserNeyModel, max_shard_entries: int = 1 << 22
) -> DataFrame:
    """Compute per-byte ``perplexity``, including the end marker, for each ``document_key("lang")``.

    Null text is treated as empty, and unknown languages use a uniform distribution over the 256
    symbols. Each broadcast holds the unigrams plus at most ``max_shard_entries`` 16-byte entries.
    Larger models take more passes over the texts; sharding does not affect results.
    """
    texts = documents.select(document_key("lang"), text_or_empty(), _language_hash())
    shard_scores = []
    for shard_index, slots in enumerate(_shard_slots(model, max_shard_entries)):
        shard = documents.sparkSession.sparkContext.broadcast(_load_shard(model, slots))
        scored = _score_shard(texts, shard, model.order, with_unigrams=shard_index == 0)
        with limit_batch_size(documents.sparkSession):
            shard_scores.append(stage(scored.dropDuplicates(["key"])))
        shard.destroy()
    return (
        union_by_name(shard_scores)
        .groupBy("key")
        .agg(F.exp(F.sum("surprise")).alias("perplexity"))
    )


def _language_hash() -> Column:
    return F.xxhash64("lang").alias("language")


def _count_ngrams(
    documents: DataFrame, order: int, weight: Column | float
) -> DataFrame:
    schema = "language long, gram long, count double"
    build_batch = make_batch_builder(schema)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, READ_BATCH_BYTES):
            texts, languages, weights = batch.columns
            for language, row_indices, grams, lengths in _ngrams_by_language(
                texts, languages, order
            ):
                encoded = pa.array(grams).dictionary_encode()
                ngram_weights = np.repeat(weights.to_numpy()[row_indices], lengths)
                counts = np.bincount(encoded.indices.to_numpy(), ngram_weights)
                yield build_batch(
                    np.full(len(counts), language), encoded.dictionary, counts
                )

    weighted_texts = documents.select(
        text_or_empty(), _language_hash(), F.lit(weight).cast("double").alias("weight")
    )
    total = F.ceil(F.sum("count") * (1 - ROUNDING_TOLERANCE)).alias("count")
    return (
        map_batches(weighted_texts, count_batches, schema)
        .groupBy("language", "gram")
        .agg(total)
    )


def _ngrams_by_language(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple]:
    """Yield (language, row indices, n-grams ending at each symbol, n-gram count per row)."""
    languages = languages.to_numpy()
    for language in np.unique(languages):
        row_indices = np.flatnonzero(languages == language)
        data, offsets = to_byte_buffers(texts.take(row_indices))
        lengths = np.diff(offsets) + 1
        symbols = np.insert(
            data, np.append(np.zeros(7, np.int64), offsets[1:]), BOUNDARY
        )
        grams = np.ndarray(len(symbols) - 7, ">i8", symbols, strides=(1,)).astype(
            np.int64
        )

        # Pad the context before the start of each text with boundary bytes.
        n_padded = np.minimum(lengths, order - 1)
        grams[
            concat_ranges(lengths_to_offsets(lengths)[:-1], n_padded)
        ] |= -1 << 8 * concat_ranges(1, n_padded)
        grams &= SYMBOLS**order - 1
        yield language, row_indices, grams, lengths


def _discounts(counts: DataFrame) -> DataFrame:
    counts_of_counts = {
        count: F.count_if(F.col("count") == count) for count in (1, 2, 3, 4)
    }
    scale = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * scale * F.try_divide(
            counts_of_counts[count + 1], counts_of_counts[count]
        )
        is_valid = (estimate > 0) & (estimate < count)
        return F.when(is_valid, estimate).otherwise(FALLBACK_DISCOUNTS[count - 1])

    discounts = F.array(*map(estimate_discount, (1, 2, 3)))
    return counts.groupBy("language", "level").agg(discounts.alias("discounts"))


def _shard_slots(model: KneserNeyModel, max_shard_entries: int) -> list[range]:
    slot_sizes = (
        model.table.filter(F.col("slot") != UNIGRAM_SLOT)
        .groupBy("slot")
        .count()
        .collect()
    )
    starts, shard_size = [0], 0
    for slot, n_entries in sorted(slot_sizes):
        if n_entries > max_shard_entries:
            raise ValueError(f"This model needs shards of at least {n_entries} entries")
        if shard_size + n_entries > max_shard_entries:
            starts.append(slot)
            shard_size = 0
        shard_size += n_entries
    return [range(start, end) for start, end in zip(starts, [*starts[1:], SLOTS])]


def _load_shard(model: KneserNeyModel, slots: range) -> tuple[np.ndarray, np.ndarray]:
    in_shard = F.col("slot").between(slots.start, slots.stop - 1) | (
        F.col("slot") == UNIGRAM_SLOT
    )
    entries = model.table.filter(in_shard).drop("slot").toArrow()
    hashes = hash_rows([entries["language"].to_numpy(), entries["entry"].to_numpy()])
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], entries["value"].to_numpy()[sort_indices]


def _score_shard(
    texts: DataFrame, shard: Broadcast, order: int, with_unigrams: bool
) -> DataFrame:
    """Compute ``surprise``, this shard's contribution to each text's mean negative log-likelihood.

    The contribution is relative to the unigram baseline, which is added only if ``with_unigrams``.
    """

    def score_batch(texts: pa.Array, languages: pa.Array) -> list[np.ndarray]:
        means = np.zeros(len(texts))
        for language, row_indices, grams, lengths in _ngrams_by_language(
            texts, languages, order
        ):
            encoded = pa.array(grams).dictionary_encode()
            probs_by_level = _interpolate(
                shard.value, language, encoded.dictionary.to_numpy(), order
            )
            neg_log_probs = -np.log(
                probs_by_level[order] / (1 if with_unigrams else probs_by_level[1])
            )
            means[row_indices] = (
                sum_lists(neg_log_probs.take(encoded.indices.to_numpy()), lengths)
                / lengths
            )
        return [means]

    input_columns = ["text", "language"]
    return with_computed_columns(
        texts,
        input_columns,
        "surprise double",
        lambda: score_batch,
        input_columns,
        size=READ_BATCH_BYTES,
    )


def _interpolate(
    shard: tuple[np.ndarray, np.ndarray], language: int, grams: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the interpolated probability of each n-gram's last symbol at orders 0 to ``order``."""

    def lookup_values(entries: np.ndarray, default: float) -> np.ndarray:
        return lookup_sorted(
            *shard, hash_rows([np.full(len(entries), language), entries]), default
        )

    probs_by_level = [np.full(len(grams), 1 / SYMBOLS)]
    for level in range(1, order + 1):
        entries = SYMBOLS**level + grams % SYMBOLS**level
        probs_by_level.append(
            lookup_values(entries, 0.0)
            + lookup_values(-(entries >> 8), 1.0) * probs_by_level[-1]
        )
    return probs_by_level
