"""Predict a merchant's category from its name and prices.

The model is naive Bayes, stored as a table of counts and applied with a join. The vocabulary grows
with the number of merchants, so it stays distributed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import is_foreign
from cardmart.functions.rows import top_by_weight
from cardmart.functions.text import words
from cardmart.matching.spellings import seller
from cardmart.model import Star
from cardmart.operators.spending import debits, assigned_categories
from cardmart.sources.scratch import stage

# Merchants whose id is a multiple of this are held out to measure accuracy.
TEST_EVERY = 5
# Prefix and suffix length. Both are features alongside the word, to tolerate typos and truncation.
WORD_END_LETTERS = 6
PRICE_BANDS_PER_DOUBLING = 2
# Smoothing strength for each feature, as a pseudo-count of merchants.
NAME_SMOOTHING = 2.0
PRICE_SMOOTHING = 10.0


def predict_merchant_category(star: Star) -> DataFrame:
    """Return each merchant's ``predicted`` category, its ``confidence`` and the known ``label``.

    The label is the most frequent category among the merchant's debits. ``split`` is ``train``,
    ``test`` or ``unlabeled``, and only ``train`` labels are used to fit the model.
    """
    merchants = stage(_build_labelled_merchants(star))
    base_cols = ["merchant_id", "split", "label"]
    is_train = F.col("split") == "train"
    # Safe to collect: one row per category.
    class_counts = dict(
        sorted(merchants.filter(is_train).groupBy("label").count().collect())
    )
    if not class_counts:
        null = F.lit(None)
        return merchants.select(base_cols).withColumns(
            {"predicted": null.cast("string"), "confidence": null.cast("double")}
        )
    priors = {
        label: count / sum(class_counts.values())
        for label, count in class_counts.items()
    }

    features = merchants.select(*base_cols, F.inline(_extract_features()))
    log_odds = (
        math.log(prior) + F.zeroifnull(F.sum(F.col("lifts")[index]))
        for index, prior in enumerate(priors.values())
    )
    scored = (
        features.join(
            stage(_compute_feature_log_odds(features.filter(is_train), priors)),
            "clue",
            "left",
        )
        .groupBy(base_cols)
        .agg(F.array(*log_odds).alias("scores"))
        .withColumn("best", F.array_max("scores"))
    )
    max_score = F.col("best")
    normalizer = F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
    )
    return scored.select(
        *base_cols,
        F.lit(list(priors))[F.array_position("scores", max_score) - 1].alias(
            "predicted"
        ),
        F.round(1 / normalizer, 6).alias("confidence"),
    )


def _build_labelled_merchants(star: Star) -> DataFrame:
    per_category = (
        debits(star)
        .join(assigned_categories(star), "category_id", "left")
        .groupBy("merchant_id", "category")
        .agg(
            F.count("*").alias("n"),
            F.count("category").alias("n_labelled"),
            F.sum(F.log2("amount_brl")).alias("log_prices"),
            F.max(is_foreign()).alias("is_foreign"),
        )
    )
    merchant_stats = per_category.groupBy("merchant_id").agg(
        top_by_weight("category", "n_labelled").alias("label"),
        F.round(F.sum("log_prices") / F.sum("n") * PRICE_BANDS_PER_DOUBLING).alias(
            "price_band"
        ),
        F.max("is_foreign").alias("is_foreign"),
    )
    split = (
        F.when(F.isnull("label"), "unlabeled")
        .when(F.col("merchant_id") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    return star.merchants.join(merchant_stats, "merchant_id", "left").withColumn(
        "split", split
    )


def _extract_features() -> Column:
    def make_feature(text: Column, smoothing: float) -> Column:
        return F.struct(text.alias("clue"), F.lit(smoothing).alias("smoothing"))

    def with_affixes(word: Column) -> Column:
        length, dash = F.lit(WORD_END_LETTERS), F.lit("-")
        prefix = F.concat(F.left(word, length), dash)
        suffix = F.concat(dash, F.right(word, length))
        return F.array(word, prefix, suffix)

    name_tokens = F.array_distinct(
        F.flatten(F.transform(words(seller(F.col("merchant"))), with_affixes))
    )
    price_token = F.concat_ws(" ", F.lit("price"), "price_band", "is_foreign")
    return F.array_append(
        F.transform(name_tokens, lambda token: make_feature(token, NAME_SMOOTHING)),
        make_feature(price_token, PRICE_SMOOTHING),
    )


def _compute_feature_log_odds(
    features: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Compute each feature's log-odds contribution per category, in the order of ``priors``.

    With its category distribution smoothed towards the priors, a feature multiplies the odds of
    each category by 1 + count / (smoothing * prior).
    """
    log_odds = F.zip_with(
        F.lit(list(priors)),
        F.lit(list(priors.values())),
        lambda label, prior: F.log1p(
            F.col("counts")[label] / (F.col("smoothing") * prior)
        ),
    )
    return (
        features.groupBy("clue", "smoothing", "label")
        .count()
        .groupBy("clue", "smoothing")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias(
                "counts"
            )
        )
        .select("clue", log_odds.alias("lifts"))
    )
