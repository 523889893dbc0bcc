"""Find cards used at the same small merchants, such as replacement or family cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import is_debit
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import stage

MIN_SIMILARITY = 0.3
# Merchants with more cards than this are treated as chains, which carry no similarity signal.
MAX_CARDS_PER_MERCHANT = 100
MIN_MERCHANTS = 5
# A pair with similarity s collides in an LSH band with probability s^2, so the false negative rate
# at 0.3 is about 1 in 400.
BANDS = 64


def find_similar_cards(
    facts: DataFrame, min_similarity: float = MIN_SIMILARITY, bands: int = BANDS
) -> DataFrame:
    """Find card pairs whose sets of small merchants have Jaccard similarity >= ``min_similarity``.

    MinHash LSH generates the candidates, which avoids enumerating the many pairs that share only
    one merchant. Exact similarity is then computed with joins, without collecting merchant sets.
    """
    visits = (
        facts.filter(is_debit()).select("card_id", "merchant_id").dropna().distinct()
    )
    eligible = (
        visits.groupBy("merchant_id")
        .count()
        .filter(F.col("count") <= MAX_CARDS_PER_MERCHANT)
    )
    visits = stage(
        lookup_join(visits, eligible.drop("count"), "merchant_id").select(
            visits.columns
        )
    )

    size_a = F.col("size_a")
    size_b = F.col("size_b")
    n_shared = F.col("shared")
    size_filter = F.least(size_a, size_b) / F.greatest(size_a, size_b) >= min_similarity
    similarity = n_shared / (size_a + size_b - n_shared)
    return (
        _generate_candidate_pairs(visits, bands)
        .filter(size_filter)
        .join(visits.toDF("card_a", "merchant_id"), "card_a")
        .join(
            visits.toDF("card_b", "merchant_id"), ["card_b", "merchant_id"], "left_semi"
        )
        .groupBy("card_a", "card_b", size_a, size_b)
        .agg(F.count("*").alias("shared"))
        .filter(similarity >= min_similarity)
        .select("card_a", "card_b", n_shared, similarity.alias("similarity"))
    )


def _generate_candidate_pairs(visits: DataFrame, bands: int) -> DataFrame:
    """Return card pairs that match on both MinHash values of any band, with their set sizes.

    Cards in the same bucket share a small merchant, which bounds the bucket size.
    """
    minhashes = [f"min(xxhash64({seed}, merchant_id))" for seed in range(2 * bands)]
    buckets = ", ".join(
        f"xxhash64({a}, {b})" for a, b in zip(minhashes[::2], minhashes[1::2])
    )
    card_buckets = (
        visits.groupBy("card_id")
        .agg(F.count("*").alias("size"), F.expr(f"array({buckets})").alias("buckets"))
        .filter(F.col("size") >= MIN_MERCHANTS)
        .select("card_id", "size", F.explode("buckets"))
    )
    return (
        card_buckets.toDF("card_a", "size_a", "bucket")
        .join(card_buckets.toDF("card_b", "size_b", "bucket").hint("merge"), "bucket")
        .filter(F.col("card_a") < F.col("card_b"))
        .drop("bucket")
        .distinct()
    )
