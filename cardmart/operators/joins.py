"""Join helpers for skewed keys."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.rows import evaluate_once
from cardmart.session import get_shuffle_partitions

# Estimated compressed size of one key. Spark compares compressed size to the broadcast threshold.
BYTES_PER_KEY = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup that was grouped or windowed by the join key.

    Spark broadcasts the lookup if it is small enough. Otherwise it splits skewed partitions across
    tasks, but only if both sides come directly from a shuffle. A lookup already partitioned by the
    key is not shuffled again, so it is joined on a copy of its key to force that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    copied_keys = evaluate_once({name: F.col(name) for name in join_keys})
    value_cols = (name for name in lookup_df.columns if name not in join_keys)
    return df.join(lookup_df.select(copied_keys, *value_cols), join_keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup, salting hot keys to spread them across tasks.

    The salt is a hash of the ``by`` columns, which should distinguish rows that share a key. Only
    lookup rows for hot keys are replicated, once per salt bucket. Hot keys are detected by counting
    ``df``, unless ``counts`` provides each key's row count ``n``. Salting is skipped if the lookup
    passes ``fits_broadcast``, since a broadcast join needs no shuffle.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(on), how)
    num_buckets = _salt_bucket_count(
        count_keys(df, on) if counts is None else counts, on
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def broadcast_hot_keys_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Left-join to a lookup with per-key row counts ``n``, broadcasting the hot keys.

    The most frequent keys are broadcast, up to the session's broadcast threshold, so their rows
    are not shuffled. The remaining rows use ``salted_join``. Both inputs are read more than once,
    so stage them first if they are expensive to compute.
    """
    join_keys = list(on)
    threshold = _find_hot_key_threshold(lookup_df)
    is_hot = reduce(and_, map(F.isnotnull, join_keys), F.col("n") > threshold)
    hot_df = F.broadcast(lookup_df.filter(is_hot).drop("n"))
    cold_df = lookup_df.filter(~is_hot)
    if not threshold:
        return df.join(hot_df, join_keys, "left")
    cold_joined_df = salted_join(
        df.join(hot_df, join_keys, "left_anti"),
        cold_df.drop("n"),
        join_keys,
        by,
        "left",
        cold_df,
    )
    return df.join(hot_df, join_keys).unionByName(cold_joined_df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= _get_broadcast_threshold(df.sparkSession)


def count_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each distinct key with its row count ``n``."""
    return df.groupBy(*key_cols).agg(F.count("*").alias("n"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _find_hot_key_threshold(counts: DataFrame) -> int:
    """Return the lowest ``n`` such that keys with more rows fit one broadcast, or 0 if all fit."""
    remaining_capacity = _get_broadcast_threshold(counts.sparkSession) // BYTES_PER_KEY
    # Safe to collect: r rows yield at most sqrt(2r) distinct per-key counts.
    for n, num_keys in sorted(counts.groupBy("n").count().collect(), reverse=True):
        remaining_capacity -= num_keys
        if remaining_capacity < 0:
            return n
    return 0


def _salt_bucket_count(counts: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return the number of salt buckets for a row's key, based on per-key row counts ``n``.

    With p shuffle partitions, the p most frequent keys share p tasks in proportion to their counts.
    No other key can exceed one partition's share of the rows.
    """
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    hash_expr = f"xxhash64({', '.join(key_cols)})"
    top_keys = (
        counts.select(F.expr(hash_expr), "n").orderBy(F.desc("n")).take(num_partitions)
    )
    total = sum(n for _, n in top_keys)
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, n in top_keys:
        if n * num_partitions > total:
            hashes_by_bucket_count[
                2 ** (n * num_partitions // total).bit_length()
            ].append(f"{key_hash}L")
    cases = (
        F.when(F.expr(f"{hash_expr} IN ({', '.join(hashes)})"), num_buckets)
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
