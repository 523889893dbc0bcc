"""Toxicity scoring with a classifier trained only on confirmed toxic and unlabelled texts.

Training uses the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama,
"Positive-unlabeled learning with non-negative risk estimator", 2017. Features are words and their
prefixes, so that a stem generalises to inflections not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    find_indices,
    concat_ranges,
    sum_lists,
)
from cardmart.llm.batches import (
    make_batch_builder,
    slice_batches,
    text_or_empty,
    with_computed_columns,
)
from cardmart.llm.memory import map_batches, limit_batch_size
from cardmart.llm.sieve import split_by_bloom_filter
from cardmart.llm.words import WHITE_SPACE, Words, hash_spans
from cardmart.sources.scratch import scratch_scope, stage

SEPARATORS = WHITE_SPACE + punctuation.encode()
SHORTEST_STEM, LONGEST_STEM = 3, 12
# Counts are divided by sqrt(1 + words / this) so that long texts do not score higher by chance.
SHORT_TEXT_WORDS = 100
# Also score passages of this many words, doubling each time, so toxic passages are not diluted.
MIN_PASSAGE_LENGTH = 150
# Long clean texts contain isolated toxic words, so cap each word's contribution to a passage at
# this fraction of the bias.
MAX_WORD_SHARE = 0.6
# Multiples of this step sum exactly, so a score does not depend on earlier texts in the batch.
WEIGHT_STEP = 2.0**-20
STEPS = 400
LEARNING_RATE = 0.1
DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted feature hashes, one weight per feature, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Examples:
    """A sparse COO matrix (``row``, ``feature``, ``value``) with an ``is_toxic`` label per row."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    is_toxic: np.ndarray


def train_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    max_features: int = 512,
    sparsity: float = 0.5,
) -> ToxicityModel:
    """Train on the ``text`` of both inputs; ``prior`` is the toxic fraction of ``unlabelled_df``.

    Up to ``max_examples`` distinct texts are sampled by hash from each input, without truncation.
    Spark selects the ``max_features`` features most clearly overrepresented in the toxic texts,
    and only their counts are collected. If either input is empty, every score equals the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1")
    with scratch_scope(toxic_df.sparkSession), limit_batch_size(toxic_df.sparkSession):
        samples = [
            _sample(toxic_df, max_examples, True),
            _sample(unlabelled_df, max_examples, False),
        ]
        train_df = stage(samples[0].union(samples[1]))
        features = _select_features(train_df, max_features)
        examples = _collect_examples(train_df, features)
    return ToxicityModel(
        features, *fit_non_negative(examples, len(features), prior, sparsity)
    )


def score_toxicity(
    df: DataFrame,
    model: ToxicityModel,
    output_col: str = "score",
    keep_text: bool = True,
) -> DataFrame:
    """Score each full ``text`` from 0 to 1, without a shuffle; 0.5 and above is toxic.

    The score is the maximum over the full text and its passages, which may start at any word. A
    passage needs at least two positively weighted words to be classified as toxic.

    Null and empty texts are scored on the bias alone, and duplicate rows get identical scores.
    An existing ``output_col`` is replaced.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [_sigmoid(model.bias + _Vocabulary(texts).evidence(model))]

    text = F.make_valid_utf8(text_or_empty())
    drop_cols = [] if keep_text else ["text"]
    return with_computed_columns(
        df, [text], f"`{output_col}` double", lambda: score_batch, drop_cols
    )


def drop_toxic(
    df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns.

    Each text is sent to Python once and is not sent back; toxic documents are removed by an
    anti-join on the text digest.
    """
    digest = F.sha2(text_or_empty(), 256).alias("key")
    scored_df = score_toxicity(df.select(digest, "text"), model, keep_text=False)
    with limit_batch_size(df.sparkSession):
        toxic_keys_df = stage(
            scored_df.filter(F.col("score") >= threshold).select("key").distinct()
        )
    candidates_df, clean_df = split_by_bloom_filter(
        df.select(digest, F.struct("*").alias("document")), toxic_keys_df
    )
    return clean_df.union(candidates_df.join(toxic_keys_df, "key", "left_anti")).select(
        "document.*"
    )


def fit_non_negative(
    examples: Examples, n_features: int, prior: float, sparsity: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, minimising the non-negative risk under logistic loss.

    The risk on clean texts is estimated as the unlabelled risk minus the toxic contribution. A
    negative estimate indicates overfitting, so that step performs gradient ascent on it instead.
    Weights are clipped at zero so that adding words cannot mask toxic ones. The L1 penalty per
    unit of weight equals a loss of ``sparsity`` on one toxic example.
    """
    is_toxic = examples.is_toxic
    toxic_loss_weights = prior * is_toxic / max(is_toxic.sum(), 1)
    clean_loss_weights = ~is_toxic / max((~is_toxic).sum(), 1) - toxic_loss_weights
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    weights, (first_moment, second_moment) = parameters[:-1], np.zeros(
        (2, n_features + 1)
    )

    for step in range(1, STEPS + 1 if n_features else 0):
        terms = weights[examples.feature] * examples.value
        margins = parameters[-1] + np.bincount(examples.row, terms, len(is_toxic))
        scores = _sigmoid(margins)
        if clean_loss_weights @ np.logaddexp(0, margins) >= 0:
            margin_grads = (
                toxic_loss_weights * (scores - 1) + clean_loss_weights * scores
            )
        else:
            margin_grads = -clean_loss_weights * scores
        weight_grads = np.bincount(
            examples.feature, margin_grads[examples.row] * examples.value, n_features
        )
        gradient = np.append(
            weight_grads + sparsity * toxic_loss_weights.max(), margin_grads.sum()
        )

        first_moment += (1 - DECAYS[0]) * (gradient - first_moment)
        second_moment += (1 - DECAYS[1]) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - DECAYS[1] ** step)) + np.finfo(float).eps
        parameters -= LEARNING_RATE * first_moment / (1 - DECAYS[0] ** step) / scale
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


class _Vocabulary:
    """The distinct words in a batch of texts, with their features and occurrences per text."""

    def __init__(self, texts: pa.Array):
        words = Words.of(pc.utf8_lower(texts), SEPARATORS)
        encoded = pa.array(words.hashes()).dictionary_encode()
        self._word = encoded.indices.to_numpy()
        self._words_per_text = words.per_text
        occurrence_idx = np.zeros(len(encoded.dictionary), np.int64)
        occurrence_idx[self._word] = np.arange(len(self._word))

        n_stems = (
            np.clip(words.lengths[occurrence_idx], SHORTEST_STEM - 1, LONGEST_STEM)
            - SHORTEST_STEM
            + 1
        )
        starts = np.repeat(words.starts[occurrence_idx], n_stems)
        stem_hashes = hash_spans(
            words.data, starts, concat_ranges(SHORTEST_STEM, n_stems)
        )
        word_hashes = ~encoded.dictionary.to_numpy()
        self.features = np.insert(
            stem_hashes, lengths_to_offsets(n_stems)[1:], word_hashes
        ).view(np.int64)
        self._features_per_word = n_stems + 1

    def values_of(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return length-normalised counts of sorted ``features`` as (row, feature index, value)."""
        indices = (
            pc.index_in(self.features, pa.array(features)).fill_null(-1).to_numpy()
        )
        n_matches = sum_lists(indices >= 0, self._features_per_word)
        matched_idx = np.flatnonzero(n_matches[self._word])
        word_ids = self._word[matched_idx]
        feature_idx = indices[indices >= 0][
            concat_ranges(lengths_to_offsets(n_matches)[word_ids], n_matches[word_ids])
        ]
        row_idx = np.repeat(
            parent_indices(self._words_per_text)[matched_idx], n_matches[word_ids]
        )
        flat_idx, counts = np.unique(
            row_idx * len(features) + feature_idx, return_counts=True
        )
        row_idx, feature_idx = np.divmod(flat_idx, len(features))
        return (
            row_idx,
            feature_idx,
            counts / _length_scale(self._words_per_text[row_idx]),
        )

    def evidence(self, model: ToxicityModel) -> np.ndarray:
        """Return each text's maximum normalised weight sum over the full text and its passages."""
        feature_weights = np.append(model.weights, 0)[
            find_indices(model.features, self.features)
        ]
        weights = sum_lists(feature_weights, self._features_per_word)[self._word]
        max_scores = sum_lists(weights, self._words_per_text) / _length_scale(
            self._words_per_text
        )

        # Weights are non-negative, so only passages starting at a non-zero weight need checking.
        nonzero_idx = np.flatnonzero(weights)
        offsets = lengths_to_offsets(self._words_per_text)
        row_idx = np.searchsorted(offsets, nonzero_idx, "right") - 1
        window_size = MIN_PASSAGE_LENGTH
        while window_size < self._words_per_text.max(initial=0):
            capped_weights = np.minimum(
                weights[nonzero_idx] / _length_scale(window_size),
                -model.bias * MAX_WORD_SHARE,
            )
            prefix_sums = lengths_to_offsets(
                (capped_weights / WEIGHT_STEP).astype(np.int64)
            )
            ends = np.searchsorted(
                nonzero_idx, np.minimum(nonzero_idx + window_size, offsets[row_idx + 1])
            )
            np.maximum.at(
                max_scores,
                row_idx,
                (prefix_sums[ends] - prefix_sums[:-1]) * WEIGHT_STEP,
            )
            window_size *= 2
        return max_scores


def _length_scale(n_words: np.ndarray | int) -> np.ndarray:
    return np.sqrt(1 + n_words / SHORT_TEXT_WORDS)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _sample(df: DataFrame, max_examples: int, is_toxic: bool) -> DataFrame:
    texts_df = df.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    hashed_df = texts_df.withColumn("hash", F.xxhash64("text"))
    sampled_hashes_df = (
        hashed_df.select("hash").distinct().orderBy("hash").limit(max_examples)
    )
    sample_df = hashed_df.join(
        F.broadcast(sampled_hashes_df), "hash", "left_semi"
    ).dropDuplicates(["hash"])
    return sample_df.select("text", F.lit(is_toxic).alias("is_toxic"))


def _select_features(train_df: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with toxic texts."""
    class_counts = dict(train_df.groupBy("is_toxic").count().collect())
    if len(class_counts) < 2:
        return np.zeros(0, np.int64)
    schema = "feature long, toxic double, unlabelled double"
    build_batch = make_batch_builder(schema)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vocabulary = _Vocabulary(batch["text"])
            features = pc.unique(vocabulary.features).to_numpy()
            row_idx, feature_idx, _ = vocabulary.values_of(features)
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[row_idx]
            yield build_batch(
                features,
                np.bincount(feature_idx, is_toxic),
                np.bincount(feature_idx, ~is_toxic),
            )

    n_toxic = F.sum("toxic")
    n_unlabelled = F.sum("unlabelled")
    # Lower confidence bound on the log ratio of toxic to unlabelled document frequency.
    ratio = (
        (n_toxic + 0.5)
        / class_counts[True]
        / ((n_unlabelled + 0.5) / class_counts[False])
    )
    lower_bound = F.log(ratio) - 2 * F.sqrt(
        1 / (n_toxic + 0.5) + 1 / (n_unlabelled + 0.5)
    )
    grouped = map_batches(train_df, count_doc_frequencies, schema).groupBy("feature")
    candidates_df = grouped.agg((n_toxic * lower_bound).alias("merit")).filter(
        "merit > 0"
    )
    top_features = (
        candidates_df.orderBy(F.desc("merit"), "feature").limit(max_features).toArrow()
    )
    return np.sort(top_features["feature"].to_numpy())


def _collect_examples(train_df: DataFrame, features: np.ndarray) -> Examples:
    def extract_features(texts: pa.Array) -> list[pa.Array]:
        row_idx, *columns = _Vocabulary(texts).values_of(features)
        offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(offsets, values) for values in columns]

    schema = "feature array<int>, value array<double>"
    hashed_df = train_df.withColumn("hash", F.xxhash64("text"))
    table = with_computed_columns(
        hashed_df, ["text"], schema, lambda: extract_features, ["text"]
    ).toArrow()
    table = table.sort_by([("is_toxic", "ascending"), ("hash", "ascending")])
    return Examples(
        parent_indices(pc.list_value_length(table["feature"]).to_numpy()),
        pc.list_flatten(table["feature"]).to_numpy(),
        pc.list_flatten(table["value"]).to_numpy(),
        table["is_toxic"].to_numpy(),
    )
