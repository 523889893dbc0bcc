"""Approximate aggregations using fixed-size sketches, in a single pass with minimal shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import month_label
from cardmart.functions.money import cents, from_cents
from cardmart.model import AMOUNT_TYPE, Star
from cardmart.operators.spending import dated_debits

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
ALL_TIME = "all"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

FREQUENT_SHARE = 0.005
COUNT_ERROR = 0.001
# A frequent-items sketch with m counters has a maximum error of ERROR_PER_COUNTER * n / m.
ERROR_PER_COUNTER = 3.5
MERGE_GROUPS = 256


def monthly_sketches(star: Star) -> DataFrame:
    """Count transactions and build card and merchant HyperLogLog sketches per purchase month."""
    return (
        star.facts.join(
            star.dates.withColumn("period", month_label("purchase_date")), "date_id"
        )
        .groupBy("period")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("card_id", HLL_LG_CONFIG_K).alias("cards"),
            F.hll_sketch_agg("merchant_id", HLL_LG_CONFIG_K).alias("merchants"),
        )
    )


def active_counts(sketches: DataFrame) -> DataFrame:
    """Roll up ``monthly_sketches`` to distinct cards and merchants per month, year and overall."""
    periods = F.array("period", F.substring_index("period", "-", 1), F.lit(ALL_TIME))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("cards", "merchants")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("n").alias("n"), *estimates)
    )


def ticket_quantiles(star: Star) -> DataFrame:
    """Estimate the median, 90th and 99th percentile debit amounts per quarter and category."""
    quantiles = F.percentile_approx(
        cents(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = (
        from_cents(quantiles[index]).cast(AMOUNT_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        dated_debits(star)
        .join(star.categories, "category_id")
        .groupBy("year", "quarter", "category")
        .agg(F.count("*").alias("n"), *estimates)
    )


def frequent_merchants(
    lines: DataFrame, share: float = FREQUENT_SHARE, error: float = COUNT_ERROR
) -> DataFrame:
    """Find the heavy hitters: all merchants that appear on at least ``share`` of the lines.

    Merchants below ``share - error`` are never returned, and each count is accurate to within
    ``error`` times the total line count. Partial sketches are merged in two stages so that no
    single task receives them all.
    """
    threshold = share - error / 2
    n_counters = math.ceil(ERROR_PER_COUNTER / (error / 2))
    partial_sketches = lines.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        F.count("*").alias("n"),
        F.call_function("approx_top_k_accumulate", "merchant", F.lit(n_counters)).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("n").alias("n_all"),
        F.call_function("approx_top_k_combine", "sketch", F.lit(n_counters)).alias(
            "sketch"
        ),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(1 / (share - error)))
    )
    return (
        merged.select("n_all", F.inline(top_k))
        .filter(F.col("count") >= F.col("n_all") * threshold)
        .select(F.col("item").alias("merchant"), F.col("count").alias("n"), "n_all")
    )
