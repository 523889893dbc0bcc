"""Bloom-style prefilters that use key hashes to select candidate rows for an expensive step.

Rows with equal keys always fall on the same side of the split. Hash collisions only cause false
positives, so a step that compares the candidates' actual keys stays exact. The input rows are never
shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.sources.scratch import stage

BITMAP_WORDS = 1 << 20


def split_candidate_duplicates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose key is guaranteed to be unique."""
    hash_counts = rows.groupBy(F.xxhash64(*key).alias("hash")).count()
    return _split_by_bitmap(rows, key, hash_counts.filter(F.col("count") > 1))


def prefilter_by_key(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key may be present in ``lookup_df``."""
    return _split_by_bitmap(
        rows, key, lookup_df.select(F.xxhash64(*key).alias("hash"))
    )[0]


def _split_by_bitmap(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by membership in a broadcast hash bitmap, capped at ``BITMAP_WORDS`` words."""
    build_hash = F.col("hash")
    probe_hash = F.xxhash64(*key)
    bitmap = stage(
        hashes.groupBy(_word(build_hash)).agg(
            F.bit_or(_bit_mask(build_hash)).alias("_bits")
        )
    )
    joined_df = rows.select("*", _word(probe_hash)).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_set = F.zeroifnull("_bits").bitwiseAND(_bit_mask(probe_hash)) != 0
    return joined_df.filter(is_set).select(rows.columns), joined_df.filter(
        ~is_set
    ).select(rows.columns)


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)).alias("_word")


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
