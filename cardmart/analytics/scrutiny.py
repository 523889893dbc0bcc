"""Outlier detection and audit sampling to select charges for manual review."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import cents, from_cents, is_debit, integer_divide
from cardmart.operators.joins import lookup_join
from cardmart.operators.running import group_sum, running_sum, with_running_measures
from cardmart.sources.scratch import stage

MIN_DEBITS = 20
SCORE_THRESHOLD = 20
SAMPLING_INTERVAL = Decimal("10000.00")


def unusual_charges(
    facts: DataFrame, threshold: int = SCORE_THRESHOLD, min_debits: int = MIN_DEBITS
) -> DataFrame:
    """Find debits over ``threshold`` median absolute deviations (MAD) above their card's median.

    Unlike the mean and standard deviation, the median and MAD are robust to outliers. Cards with
    too few debits or a MAD of zero (mostly one amount) have no baseline and are skipped.
    """
    # The median and the MAD each divide by 2, so scale by 4 to keep integer arithmetic exact.
    units_per_cent = 4
    charges = facts.filter(is_debit() & F.isnotnull("card_id")).withColumn(
        "value", cents() * units_per_cent
    )
    histogram = stage(charges.groupBy("card_id", "value").count())
    medians = stage(
        _exact_medians(histogram, "card_id").filter(F.col("n") >= min_debits).drop("n")
    )
    deviations = histogram.join(medians, "card_id").select(
        "card_id",
        F.col("median").alias("usual"),
        F.abs(F.col("value") - F.col("median")).alias("value"),
        "count",
    )
    card_mads = _exact_medians(deviations, "card_id", "usual").withColumnRenamed(
        "median", "spread"
    )

    deviation = F.col("value") - F.col("usual")
    mad = F.col("spread")
    return (
        lookup_join(charges, card_mads.filter(mad > 0), "card_id")
        .filter(deviation > mad * threshold)
        .select(
            "txn_id",
            "card_id",
            "amount_brl",
            (F.col("usual") / (100 * units_per_cent)).alias("card_median"),
            (mad / (100 * units_per_cent)).alias("card_mad"),
            (deviation / mad).alias("score"),
        )
    )


def audit_sample(facts: DataFrame, interval: Decimal = SAMPLING_INTERVAL) -> DataFrame:
    """Draw a monetary-unit sample of debits.

    A debit is selected when it takes the running total to or past a multiple of ``interval``.
    Selection probability grows with the amount; debits of at least ``interval`` are always drawn.
    """
    charges = facts.filter(is_debit()).select("txn_id", "source_file", "amount_brl")
    totals = with_running_measures(
        charges, by=[], order=["txn_id"], so_far=running_sum(cents())
    )
    running_cents = F.col("so_far")
    step = int(interval * 100)
    hits = integer_divide(running_cents, step) - integer_divide(
        running_cents - cents(), step
    )
    return totals.filter(hits > 0).select(
        *charges.columns,
        from_cents(running_cents).alias("running_total"),
        hits.alias("hits")
    )


def _exact_medians(histogram: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's size ``n`` and exact ``median`` from a ``value``/``count`` histogram.

    Values must be even so that the midpoint is an integer. Spark's built-in exact median is
    avoided because it holds all of a group's values in the memory of one task.
    """
    ranked = with_running_measures(
        histogram,
        group_cols,
        ["value", "count"],
        so_far=running_sum("count"),
        n=group_sum("count"),
    )
    midpoint_offset = F.col("so_far") * 2 - F.col("n")
    low = F.min(F.when(midpoint_offset >= 0, F.col("value")))
    high = F.min(F.when(midpoint_offset > 0, F.col("value")))
    return ranked.groupBy(*group_cols, "n").agg(
        integer_divide(low + high, 2).alias("median")
    )
