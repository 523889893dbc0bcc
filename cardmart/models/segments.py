"""Segment cards by their share of spend in each category."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import cents, from_cents
from cardmart.functions.rows import top_by_weight
from cardmart.model import Star
from cardmart.operators.spending import debits
from cardmart.session import run_concurrently
from cardmart.sources.scratch import stage

NUM_SEGMENTS = 8
# K-means can converge to a poor local optimum, so keep the best of several runs.
NUM_RUNS = 3
MAX_ITERATIONS = 20


def card_segments(
    star: Star, num_segments: int = NUM_SEGMENTS, num_runs: int = NUM_RUNS
) -> DataFrame:
    """Return each card's k-means ``segment`` and its ``distance`` from the segment's centroid.

    The features are the shares of the card's debits per category, so total spend has no effect.
    """
    cards = stage(_build_card_profiles(star)).withColumn(
        "features", array_to_vector("profile")
    )
    base_cols = ["card_id", "total", "top_category"]
    if cards.isEmpty():
        return cards.select(base_cols).withColumns(
            {"segment": F.lit(0), "distance": F.lit(0.0)}
        )

    assigned = _assign_segments(cards, num_segments, num_runs)
    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    # Safe to broadcast: one row per segment.
    centroids = F.broadcast(assigned.groupBy("segment").agg(centroid))
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(centroids, "segment").select(
        *base_cols, "segment", distance.alias("distance")
    )


def _build_card_profiles(star: Star) -> DataFrame:
    cards = (
        debits(star)
        .filter(F.isnotnull("card_id"))
        .join(star.categories, "category_id")
        .groupBy("card_id", "category")
        .agg(F.sum(cents()).alias("cents"))
        .groupBy("card_id")
        .agg(
            F.sum("cents").alias("all_cents"),
            top_by_weight("category", "cents").alias("top_category"),
            F.map_from_entries(F.collect_list(F.struct("category", "cents"))).alias(
                "spent"
            ),
        )
        .withColumn(
            "axes",
            star.categories.agg(F.sort_array(F.collect_set("category"))).scalar(),
        )
    )
    profile = F.transform(
        "axes",
        lambda category: F.zeroifnull(F.col("spent")[category]) / F.col("all_cents"),
    )
    return cards.select(
        "card_id",
        from_cents("all_cents").alias("total"),
        "top_category",
        profile.alias("profile"),
    )


def _assign_segments(cards: DataFrame, num_segments: int, num_runs: int) -> DataFrame:
    kmeans = partial(
        KMeans, k=num_segments, maxIter=MAX_ITERATIONS, predictionCol="segment"
    )
    fit_jobs = (partial(kmeans(seed=seed).fit, cards) for seed in range(num_runs))
    best_model = min(
        run_concurrently(cards.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(cards)
