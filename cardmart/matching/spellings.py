"""Fuzzy matching of merchant names to group spelling variants of the same merchant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import cents, from_cents
from cardmart.functions.text import normalize_text
from cardmart.model import Star
from cardmart.operators.components import label_components
from cardmart.operators.joins import lookup_join, union_by_name
from cardmart.operators.spending import debits
from cardmart.sources.scratch import stage

# For shorter names, an edit distance of 1 usually means a different merchant.
MIN_LETTERS = 8


def seller(merchant: Column) -> Column:
    """Return the normalized uppercase name without the payment processor's ``PREFIX*``."""
    return normalize_text(F.substring_index(merchant, "*", -1))


def name_key(merchant: Column) -> Column:
    """Build a letters-only seller key, dropping spaces, punctuation and branch numbers."""
    return F.regexp_replace(seller(merchant), "[^A-Z]+", "")


def find_merchant_name_matches(merchants: DataFrame) -> DataFrame:
    """Find all pairs of name keys at edit distance 1, with the merchant count for each key."""
    pairs = find_single_edit_pairs(_distinct_keys(merchants))
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return pairs.select(
        first["key"].alias("key_a"),
        second["key"].alias("key_b"),
        first["merchants"].alias("merchants_a"),
        second["merchants"].alias("merchants_b"),
    )


def merchant_groups(star: Star) -> DataFrame:
    """Assign each merchant to a spelling group, with the group's most used name and total debits.

    Groups are the connected components of merchants whose name keys are equal or one edit apart.
    """
    members = label_components(
        star.merchants, "merchant_id", build_spelling_links(star.merchants)
    )
    return summarize_components(members, star, "group").drop("merchant")


def build_spelling_links(merchants: DataFrame) -> DataFrame:
    """Link each merchant to its name key's lowest id, and link those ids for keys one edit apart."""
    keys = _distinct_keys(merchants)
    exact_matches = merchants.withColumn("key", name_key(F.col("merchant"))).join(
        keys, "key"
    )
    return union_by_name(
        [
            exact_matches.select("merchant_id", "id").toDF("a", "b"),
            find_single_edit_pairs(keys).select("a.id", "b.id").toDF("a", "b"),
        ]
    )


def summarize_components(members: DataFrame, star: Star, prefix: str) -> DataFrame:
    """Add the lowest id, size, most used name and total debits of each merchant's ``component``."""
    spending = (
        debits(star)
        .groupBy("merchant_id")
        .agg(F.count("*").alias("n"), F.sum(cents()).alias("cents"))
    )
    members = stage(members.join(spending, "merchant_id", "left").fillna(0, ["n"]))
    most_used_name = F.min(F.struct(-F.col("n"), "merchant_id", "merchant"))["merchant"]
    groups = members.groupBy("component").agg(
        F.min("merchant_id").alias(f"{prefix}_id"),
        F.count("*").alias(f"{prefix}_size"),
        most_used_name.alias(f"{prefix}_name"),
        from_cents(F.sum("cents")).alias(f"{prefix}_total"),
    )
    return lookup_join(members, groups, "component").drop("component", "n", "cents")


def find_single_edit_pairs(keys: DataFrame, min_length: int = MIN_LETTERS) -> DataFrame:
    """Find all row pairs, as structs ``a`` and ``b``, whose ``key`` values are at edit distance 1.

    ``keys`` must already be staged, and its ``key`` and ``id`` columns must each be unique.

    Each key is expanded into itself and all its single-character deletions. Two keys are one edit
    apart if they match after deleting the same position, or if a deletion of one equals the other.
    At most one key per alphabet letter can share a variant and position, so buckets stay small.
    """
    keys = keys.filter(F.length("key") >= min_length)
    del_pos = F.col("gap")
    variant = F.when(del_pos == 0, F.col("key")).otherwise(
        F.overlay("key", F.lit(""), del_pos, 1)
    )
    variants = keys.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length("key")))
    ).select(F.xxhash64(variant).alias("variant"), "gap", "id")
    # Force a sort-merge join: Spark estimates size from the unexploded keys and might broadcast.
    other_variants = variants.toDF("variant", "other_gap", "other_id").hint("merge")
    is_aligned = (del_pos == F.col("other_gap")) | (F.least(del_pos, "other_gap") == 0)
    candidates = (
        variants.join(other_variants, "variant")
        .filter(is_aligned & (F.col("id") < F.col("other_id")))
        .select("id", "other_id")
        .distinct()
    )
    key_structs = keys.select("id", F.struct("key", *keys.drop("key").columns))
    return (
        candidates.join(key_structs.toDF("id", "a"), "id")
        .join(key_structs.toDF("other_id", "b"), "other_id")
        .filter(F.levenshtein("a.key", "b.key", 1) == 1)
        .select("a", "b")
    )


def _distinct_keys(merchants: DataFrame) -> DataFrame:
    keys = merchants.groupBy(name_key(F.col("merchant")).alias("key")).agg(
        F.min("merchant_id").alias("id"), F.count("*").alias("merchants")
    )
    return stage(keys).filter(F.col("key") != "")
