"""Recommend long-tail merchants to cards.

Small merchants are local, so cards form communities around them, and each card is recommended the
merchants that the rest of its community uses. No step compares cards pairwise or scores every
merchant for a card, so the cost is linear in the number of distinct card-merchant pairs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.rows import top_by_weight
from cardmart.model import Star
from cardmart.operators.joins import salted_join, lookup_join, union_by_name
from cardmart.operators.running import (
    add_row_numbers,
    running_sum,
    with_running_measures,
)
from cardmart.operators.spending import card_debits
from cardmart.session import get_shuffle_partitions
from cardmart.sources.scratch import stage

NUM_RECOMMENDATIONS = 10
# Exclude this many of the most popular merchants, since cardholders already know them.
POPULAR_MERCHANT_CUTOFF = 50
PROPAGATION_PASSES = 2
GLOBAL_COMMUNITY = 0
RANKS_PER_BLOCK = 4096


def recommend_merchants(
    star: Star,
    training_cutoff: date,
    top_k: int = NUM_RECOMMENDATIONS,
    well_known: int = POPULAR_MERCHANT_CUTOFF,
) -> DataFrame:
    """Return the ``top_k`` merchants that each card had not used by ``training_cutoff``.

    ``score`` is the number of cards in the community that use the merchant, plus a fraction that
    decreases with its global ``rank``. The global rank breaks ties and backfills short lists.
    """
    visits = stage(
        card_debits(star)
        .filter(
            (F.col("purchase_date") <= training_cutoff) & F.isnotnull("merchant_id")
        )
        .groupBy("card_id", "merchant_id")
        .agg(F.count("*").alias("n"))
    )
    popularity = visits.groupBy("merchant_id").count()
    ranked = add_row_numbers(
        popularity, [F.desc("count"), "merchant_id"], "rank", after=-well_known
    )
    candidates = ranked.filter(F.col("rank") > 0).drop("count")
    visits = stage(
        salted_join(visits, candidates, ["merchant_id"], ["card_id"], "left")
    )
    long_tail_visits = visits.filter(F.isnotnull("rank"))

    cards = visits.groupBy("card_id").agg(F.count("rank").alias("used"))
    cards = stage(cards.join(_detect_communities(long_tail_visits), "card_id", "left"))
    rankings = stage(
        _rank_community_merchants(long_tail_visits.join(cards, "card_id"), candidates)
    )

    # A card's `top_k` unused merchants are always within the first used + top_k rows of a ranking.
    ranking_sizes = rankings.groupBy("community").agg(F.count("*").alias("listed"))
    cards = salted_join(cards, ranking_sizes, ["community"], ["card_id"], "left")
    candidate_ranks = stage(_generate_candidate_ranks(cards, F.col("used") + top_k))
    recommendations = (
        salted_join(candidate_ranks, rankings, ["community", "place"], by=["card_id"])
        .join(visits, ["card_id", "merchant_id"], "left_anti")
        .groupBy("card_id", "merchant_id")
        .agg(F.max("score").alias("score"))
    )
    # Spark applies this limit in each task before it shuffles by card.
    rank_window = Window.partitionBy("card_id").orderBy(F.desc("score"), "merchant_id")
    return recommendations.select(
        "card_id",
        F.row_number().over(rank_window).alias("position"),
        "merchant_id",
        "score",
    ).filter(F.col("position") <= top_k)


def _detect_communities(visits: DataFrame) -> DataFrame:
    """Assign communities by label propagation, seeding each card with its best merchant rank."""

    def propagate_labels(
        labels: DataFrame, src_col: str, dst_col: str, weight: Column
    ) -> DataFrame:
        labelled_visits = lookup_join(visits, labels, src_col)
        votes = labelled_visits.groupBy(dst_col, "community").agg(weight.alias("votes"))
        return votes.groupBy(dst_col).agg(
            top_by_weight("community", "votes").alias("community")
        )

    card_labels = visits.groupBy("card_id").agg(F.min("rank").alias("community"))
    for _ in range(PROPAGATION_PASSES):
        merchant_labels = propagate_labels(
            card_labels, "card_id", "merchant_id", F.count("*")
        )
        card_labels = propagate_labels(
            merchant_labels, "merchant_id", "card_id", F.sum("n")
        )
    return card_labels


def _rank_community_merchants(visits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rank merchants per community and globally, returning their ``place`` and ``score``."""
    community_ranking = with_running_measures(
        visits.groupBy("community", "merchant_id", "rank").agg(
            F.count("*").alias("neighbours")
        ),
        ["community"],
        [F.desc("neighbours"), "rank"],
        place=running_sum(F.lit(1)),
    )
    global_ranking = candidates.withColumns(
        {
            "community": F.lit(GLOBAL_COMMUNITY),
            "neighbours": F.lit(0),
            "place": F.col("rank"),
        }
    )
    score = F.col("neighbours") + 1 / (F.col("rank") + 1)
    return union_by_name([community_ranking, global_ranking]).select(
        "community", "place", "merchant_id", score.alias("score")
    )


def _generate_candidate_ranks(cards: DataFrame, max_rank: Column) -> DataFrame:
    """Generate ranks 1 to ``max_rank`` in each card's community ranking.

    If that ranking is too short, the same ranks are also generated for the global ranking.
    Ranks are split into blocks to distribute a large range across tasks.
    """
    block_end = F.least(F.col("first") + RANKS_PER_BLOCK - 1, max_rank)
    fallback = F.when(F.zeroifnull("listed") < max_rank, GLOBAL_COMMUNITY)
    return (
        cards.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(cards.sparkSession), "card_id", "first")
        .withColumn("place", F.explode(F.sequence("first", block_end)))
        .withColumn(
            "community", F.explode(F.array_compact(F.array("community", fallback)))
        )
        .select("card_id", "community", "place")
    )
