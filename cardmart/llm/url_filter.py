"""Allow or block URLs by rule, falling back to logistic regression when no rule matches.

Parsing, rules, features, gradients and scores all use built-in Spark expressions. Only the
fixed-length weight vector is held on the driver.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.sources.scratch import scratch_scope, stage

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
LEARNING_RATE = 0.3
MOMENTUM = 0.7
SMALLEST_SCALE = 1e-3


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, with ``path`` matched as a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: Sequence[float]

    def block_probability(self, features: Column) -> Column:
        # Spark constant-folds one JSON literal to an array; a list is sent element by element.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        total = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-total / F.sqrt(F.size(features))))


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased,
    and the path from there to ``?``, ``#`` or the end. Both are empty for a null URL or one
    without ``://``. Ties go to the first rule; if none matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, i), F.lit(""))
        for i in (1, 2)
    )
    parsed_df = df.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matched_rule_field(field: str) -> Column:
        candidates = (
            F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, field))
            for rule in longest_first
        )
        return F.coalesce(*candidates, F.lit(None).cast("string"))

    return parsed_df.withColumns(
        {
            "rule": get_matched_rule_field("name"),
            "verdict": get_matched_rule_field("verdict"),
        }
    )


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    n_buckets: int = 1 << 13,
    n_steps: int = 15,
    l2_penalty: float = 1e-5,
) -> UrlModel:
    """Fit a logistic regression on ``url`` and ``verdict`` using AdaGrad with momentum.

    Training uses up to ``max_examples`` distinct rows, sampled by hash, and ignores rows
    without a verdict. With no examples, the model predicts 0.5 for every URL.
    """
    sample_df = (
        labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", (F.col("verdict") == BLOCK).cast("double").alias("blocked"))
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_examples)
    )
    weights, velocity, squared_grad_sums = ([0.0] * n_buckets for _ in range(3))
    with scratch_scope(labelled_df.sparkSession):
        train_df = stage(
            apply_rules(sample_df, []).select(_features(n_buckets), "blocked")
        )
        n_examples = train_df.count()
        for _ in range(n_steps if n_examples else 0):
            for bucket, loss_grad in _gradient_by_bucket(
                train_df, UrlModel(weights)
            ).collect():
                grad = loss_grad / n_examples + l2_penalty * weights[bucket]
                squared_grad_sums[bucket] += grad**2
                scaled_grad = grad / (
                    math.sqrt(squared_grad_sums[bucket]) + SMALLEST_SCALE
                )
                velocity[bucket] = (
                    MOMENTUM * velocity[bucket] - LEARNING_RATE * scaled_grad
                )
                weights[bucket] += velocity[bucket]
    return UrlModel(weights)


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Add the ``apply_rules`` columns and the model's ``block_probability``, without a shuffle.

    If no rule matches, the URL is blocked when that probability exceeds 0.5. Null and empty URLs
    are scored with an empty host and path. URLs are never truncated and duplicate rows are kept.
    Existing columns with the same names as the output columns are replaced.
    """
    probability = F.col("block_probability")
    predicted_verdict = F.when(probability > 0.5, BLOCK).otherwise(ALLOW)
    return (
        apply_rules(df, rules, url_col)
        .withColumn("block_probability", _features(len(model.weights)))
        .withColumn("block_probability", model.block_probability(probability))
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
    )


def _features(n_buckets: int) -> Column:
    """Return bucket 0, the bias feature, followed by the hash buckets of host and path n-grams."""

    def hash_ngrams(field: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), field, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(field), ngram), F.lit(n_buckets - 1)) + 1,
        )

    bucket_arrays = (
        hash_ngrams(field, length)
        for field in ("host", "path")
        for length in NGRAM_LENGTHS
    )
    return F.concat(F.array(F.lit(0)), *bucket_arrays).alias("features")


def _gradient_by_bucket(train_df: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the gradient of the summed log loss, with at most one row per bucket."""
    error = model.block_probability(F.col("features")) - F.col("blocked")
    errors_df = train_df.select(
        "features", (error / F.sqrt(F.size("features"))).alias("error")
    )
    return (
        errors_df.withColumn("bucket", F.explode("features"))
        .groupBy("bucket")
        .sum("error")
    )
