"""Filter out documents that are too short, repetitive, or perplexity outliers in their language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    parent_indices,
    runs,
    sum_lists,
)
from cardmart.llm.batches import document_key, text_or_empty, with_computed_columns
from cardmart.llm.kneser_ney import (
    KneserNeyModel,
    compute_perplexities,
    train_kneser_ney,
)
from cardmart.llm.memory import limit_batch_size
from cardmart.llm.sieve import split_by_bloom_filter
from cardmart.llm.words import WHITE_SPACE, Words, byte_isin
from cardmart.operators.joins import count_keys, salted_join, lookup_join, union_by_name
from cardmart.sources.scratch import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 2
REPEAT_WINDOW = 5
SYMBOL_BYTES = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Bin width of the log-perplexity histogram used to compute quartiles.
HISTOGRAM_STEP = 0.001


def evaluate_quality(
    documents: DataFrame,
    model: KneserNeyModel | None = None,
    fence: float = 6.0,
    min_ratios: tuple[float, float] = (1.5, 1.75),
    steady_words: int = 200,
    max_ratio: float = 2.0,
) -> DataFrame:
    """Return each document's statistics, perplexity, perplexity bounds and ``kept`` flag.

    ``base_failed`` marks documents with fewer than 10 words, or with over 20% of their words in
    repeated five-word windows. The others are kept if their perplexity is between
    ``min_perplexity`` and ``max_perplexity``. By default the model is trained on all prose
    documents (at most 2% symbols), since training on markup would give markup a normal perplexity.
    Duplicates and most near duplicates of a text count as one sample in the model and the bounds.

    Each language's bounds are set around the median log perplexity of its documents that pass the
    base rules. They extend ``fence`` interquartile ranges each way, limited to at most a factor of
    ``max_ratio`` and at least the (lower, upper) factors ``min_ratios``. Perplexity is noisy for
    short texts, so for n words the margins are scaled by sqrt(1 + ``steady_words`` / n).

    A null text is treated as empty and fails the base rules; a null ``lang`` is its own language.
    Texts are not truncated. Every row gets a result, including duplicates and rows with a null id.
    Empty input gives an empty result. Other columns are ignored.
    """
    n_symbols = F.regexp_count(text_or_empty(), F.lit(f"[{SYMBOL_BYTES.decode()}]"))
    is_prose = 100 * n_symbols.cast("long") / MAX_SYMBOL_PERCENT <= F.octet_length(
        text_or_empty()
    )
    keyed = documents.select(
        document_key("lang"), F.xxhash64("lang").alias("language"), "text"
    )
    with limit_batch_size(documents.sparkSession):
        text_stats = stage(text_statistics(keyed, with_family=True))
    if model is None:
        training_texts = _weighted_texts(documents, text_stats).filter(is_prose)
        model = train_kneser_ney(training_texts, weight=F.col("weight"))
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    metrics = lookup_join(text_stats, compute_perplexities(documents, model), "key")
    metrics = stage(
        metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    )

    noise_scale = F.sqrt(1 + steady_words / F.greatest(n_words, F.lit(1)))
    margin = F.least(fence * F.col("spread"), F.log(F.lit(max_ratio)))
    lower_margin, upper_margin = (
        F.greatest(margin, F.log(F.lit(ratio))) for ratio in min_ratios
    )
    lower = F.exp(F.col("median") - lower_margin * noise_scale)
    upper = F.exp(F.col("median") + upper_margin * noise_scale)
    baselines = _perplexity_baselines(metrics)
    return salted_join(metrics, baselines, ["language"], ["key"], "left").select(
        "key.doc_id",
        *STATISTICS,
        "base_failed",
        (~F.col("base_failed") & F.col("perplexity").between(lower, upper)).alias(
            "kept"
        ),
        "perplexity",
        lower.alias("min_perplexity"),
        upper.alias("max_perplexity"),
        "key",
    )


def filter_by_quality(documents: DataFrame, **settings) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns."""
    results = evaluate_quality(documents, **settings)
    rejected = stage(results.filter("NOT kept").select("key").distinct())
    keyed = documents.select(document_key("lang"), F.struct("*").alias("document"))
    maybe_rejected, accepted = split_by_bloom_filter(keyed, rejected)
    return accepted.union(maybe_rejected.join(rejected, "key", "left_anti")).select(
        "document.*"
    )


def text_statistics(df: DataFrame, with_family: bool = False) -> DataFrame:
    """Replace ``text`` with its statistics. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    the words in five-word windows that occur more than once.

    The optional ``family`` column is the MinHash of these windows. The probability that two texts
    share a family equals the Jaccard similarity of their windows.
    """
    names = (*STATISTICS, "family") if with_family else STATISTICS
    schema = ", ".join(f"{name} long" for name in names)

    def compute_stats(texts: pa.Array) -> list[np.ndarray]:
        return _compute_statistics(texts)[: len(names)]

    return with_computed_columns(
        df, [text_or_empty()], schema, lambda: compute_stats, drop=["text"]
    )


def _weighted_texts(documents: DataFrame, text_stats: DataFrame) -> DataFrame:
    """Deduplicate by ``text`` and ``lang``, splitting a ``weight`` of 1 evenly within each family.

    Only texts that may have duplicates or near duplicates are shuffled.
    """
    family_keys = ["language", "family"]
    digests = text_stats.select(*family_keys, F.col("key.digest").alias("key"))
    distinct = stage(
        count_keys(digests, [*family_keys, "key"]).withColumnRenamed("n", "copies")
    )
    sizes = distinct.groupBy(*family_keys).agg(
        F.count("*").alias("n"), F.sum("copies").alias("n_rows")
    )
    sizes = stage(sizes.filter("n_rows > 1"))
    members = salted_join(distinct, sizes, family_keys, ["key"], counts=sizes)
    weights = stage(members.select("key", (1 / F.col("n")).alias("weight")))

    texts = documents.select(
        document_key("lang")["digest"].alias("key"), "text", "lang"
    )
    candidates, unique = split_by_bloom_filter(texts, weights)
    deduplicated = candidates.dropDuplicates(["key"]).join(weights, "key", "left")
    return union_by_name([unique, deduplicated]).fillna(1.0, "weight")


def _perplexity_baselines(metrics: DataFrame) -> DataFrame:
    """Compute each language's log-perplexity median and IQR from a histogram of its families.

    Each family contributes one value, the mean over its distinct texts. If every row counted, a
    large group of duplicates could determine a quartile or even the median.
    """
    bin_index = F.round(F.log("perplexity") / HISTOGRAM_STEP)
    texts = metrics.filter("NOT base_failed").groupBy(
        "language", "family", "key.digest"
    )
    families = texts.agg(F.min(bin_index).alias("steps")).groupBy("language", "family")
    family_means = families.agg(
        (F.round(F.avg("steps")) * HISTOGRAM_STEP).alias("level")
    )
    histogram = family_means.groupBy("language", "level").count()
    window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(window.orderBy("level")) / F.sum(
        "count"
    ).over(window)
    q1, median, q3 = (
        F.min(F.when(F.col("share") >= quartile, F.col("level")))
        for quartile in (0.25, 0.5, 0.75)
    )
    by_language = histogram.withColumn("share", cumulative_share).groupBy("language")
    return stage(by_language.agg(median.alias("median"), (q3 - q1).alias("spread")))


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    sizes = np.diff(words.offsets)
    windows = words.windows(REPEAT_WINDOW)
    return [
        words.per_text,
        sizes
        - sum_lists(byte_isin(words.data, WHITE_SPACE + CONTINUATION_BYTES), sizes),
        sum_lists(byte_isin(words.data, SYMBOL_BYTES), sizes),
        _count_duplicate_lines(Words.of(texts, separators=b"\n"), words),
        _count_repeated_words(words, windows),
        _family_hashes(words, windows),
    ]


def _family_hashes(words: Words, windows: np.ndarray) -> np.ndarray:
    min_hashes = np.zeros(len(words.per_text), np.uint64)
    has_words = words.per_text > 0
    min_hashes[has_words] = np.minimum.reduceat(
        windows, lengths_to_offsets(words.per_text)[:-1][has_words]
    )
    return min_hashes.view(np.int64)


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    start_idx, end_idx = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    has_words = end_idx > start_idx
    text_idx = parent_indices(lines.per_text)[has_words]
    _, first_idx = np.unique(
        hash_rows([text_idx, lines.hashes()[has_words]]), return_index=True
    )
    return np.bincount(np.delete(text_idx, first_idx), minlength=len(lines.per_text))


def _count_repeated_words(words: Words, windows: np.ndarray) -> np.ndarray:
    # The partial windows at the end of a text differ in length, so they never match.
    windows = hash_rows([parent_indices(words.per_text), windows])
    order = np.argsort(windows)
    _, counts = runs(windows[order])
    repeat_starts = order[np.repeat(counts > 1, counts)]
    is_repeated = np.zeros(len(windows), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return sum_lists(is_repeated, words.per_text)
