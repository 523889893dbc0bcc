"""Bloom filtering to keep rows that cannot match a join out of its shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.sources.scratch import stage

BITMAP_WORDS = 1 << 22


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys``, by ``key``.

    The keys are hashed into a bitmap whose non-zero 64-bit words (at most ``BITMAP_WORDS``) are
    broadcast. The false positive rate grows with the number of keys.
    """
    word_idx = F.pmod(F.shiftright(F.xxhash64("key"), 6), F.lit(BITMAP_WORDS)).alias(
        "_word"
    )
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bitmap_df = stage(keys.groupBy(word_idx).agg(F.bit_or(bit_mask).alias("_bits")))
    joined_df = rows.select("*", word_idx).join(F.broadcast(bitmap_df), "_word", "left")
    is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_set).select(rows.columns), joined_df.filter(
        ~is_set
    ).select(rows.columns)
