"""Market basket analysis of the categories purchased on the same card in the same month."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import month_start
from cardmart.model import Star
from cardmart.operators.joins import lookup_join, union_by_name
from cardmart.operators.spending import card_debits, assigned_categories
from cardmart.sources.scratch import stage

MIN_SUPPORT = Fraction(2, 100)
MIN_BASKETS = 5


def frequent_category_sets(
    star: Star, min_support: Fraction = MIN_SUPPORT, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Find frequent itemsets of categories, with one basket per card and month.

    Each iteration extends only the frequent itemsets, by one category. A row holds an itemset, its
    candidate extensions and the number of matching baskets. Shuffling on both itemset and
    extensions avoids FP-growth's skew, where a popular category's baskets all go to one task.
    """
    prefixes = stage(
        card_debits(star)
        .join(assigned_categories(star), "category_id")
        .groupBy("card_id", month_start("purchase_date"))
        .agg(F.sort_array(F.collect_set("category")).alias("rest"))
        .groupBy(F.array().cast("array<string>").alias("members"), "rest")
        .agg(F.count("*").alias("baskets"))
    )
    total_baskets = prefixes.agg(F.sum("baskets")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    frequent_itemsets = []
    while True:
        candidates = stage(_extend_itemsets(prefixes))
        counts = candidates.groupBy("members").agg(F.sum("baskets").alias("baskets"))
        frequent_itemsets.append(counts.filter(F.col("baskets") >= min_count))
        extendable = candidates.filter(F.size("rest") > 0)
        if extendable.isEmpty():
            break
        prefixes = lookup_join(
            extendable, frequent_itemsets[-1], "members", "left_semi"
        )

    return union_by_name(frequent_itemsets).select(
        F.array_join("members", " | ").alias("categories"),
        F.size("members").alias("n_categories"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset with each category that sorts after it, generating each superset once."""
    return (
        prefixes.select("*", F.posexplode("rest").alias("index", "category"))
        .groupBy(
            F.array_append("members", F.col("category")).alias("members"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
