"""Card usage analytics: rolling spend, cohort retention and RFM scores.

Transactions can be heavily skewed toward one card, so windows partitioned by card run over daily
or monthly aggregates, never over individual transactions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import month_start, months_apart
from cardmart.functions.money import cents, from_cents, integer_divide
from cardmart.functions.rows import struct_array
from cardmart.model import Star
from cardmart.operators.running import group_sum, running_sum, with_running_measures
from cardmart.operators.spending import card_debits
from cardmart.sources.scratch import stage

WEEK_DAYS = 7
MONTH_DAYS = 30
TOP_SCORE = 5


def card_rolling_spend(star: Star) -> DataFrame:
    """Compute daily and rolling 7- and 30-day debit totals for each day a card was used.

    The distinct merchant count is a running sum of deltas: +1 at each visit, and -1 after 30 days
    or at the next visit to that merchant, whichever comes first.
    """
    visits = (
        card_debits(star)
        .groupBy("card_id", "merchant_id", F.unix_date("purchase_date").alias("day_no"))
        .agg(F.count("*").alias("n"), F.sum(cents()).alias("cents"))
    )
    day = F.col("day_no")
    increment = F.isnotnull("merchant_id").cast("int")
    zero = F.lit(0)
    next_visit = F.lead(day).over(
        Window.partitionBy("card_id", "merchant_id").orderBy(day)
    )
    deltas = struct_array(
        [
            {
                "day_no": day,
                "n": F.col("n"),
                "cents": F.col("cents"),
                "merchants": increment,
            },
            {
                "day_no": F.col("expiry"),
                "n": zero,
                "cents": zero,
                "merchants": -increment,
            },
        ]
    )
    daily_totals = (
        visits.withColumn("expiry", F.least(next_visit, day + MONTH_DAYS))
        .select("card_id", F.inline(deltas))
        .groupBy("card_id", day)
        .agg(*(F.sum(name).alias(name) for name in ("n", "cents", "merchants")))
    )

    card_window = Window.partitionBy("card_id").orderBy(day)
    window_7d, window_30d = (
        card_window.rangeBetween(1 - n, 0) for n in (WEEK_DAYS, MONTH_DAYS)
    )
    return daily_totals.select(
        "card_id",
        F.date_from_unix_date(day).alias("purchase_date"),
        from_cents("cents").alias("day_total"),
        from_cents(F.sum("cents").over(window_7d)).alias("total_7d"),
        from_cents(F.sum("cents").over(window_30d)).alias("total_30d"),
        F.sum("n").over(window_30d).alias("n_30d"),
        F.sum("merchants").over(card_window).alias("merchants_30d"),
    ).filter(F.col("day_total") > 0)


def card_cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and spend for cohorts of cards, grouped by month of first use."""
    cohort_activity = (
        card_debits(star)
        .groupBy("card_id", month_start("purchase_date").alias("month_start"))
        .agg(F.sum(cents()).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("card_id"))
        )
        .groupBy(
            "cohort_month",
            months_apart("month_start", "cohort_month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_cards"),
            from_cents(F.sum("cents")).alias("total"),
        )
    )
    # All of a cohort's cards are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_cards").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_cards"),
        "active_cards",
        (F.col("active_cards") / cohort_size).alias("retention"),
        "total",
    )


def card_rfm_scores(star: Star) -> DataFrame:
    """Score each card's recency, frequency and monetary value from 1 to 5 by percentile rank.

    Ties get the same score, so the quintiles can differ in size.
    """
    card_metrics = stage(
        card_debits(star)
        .groupBy("card_id")
        .agg(
            F.max(F.unix_date("purchase_date")).alias("last_day"),
            F.count("*").alias("n"),
            F.sum(cents()).alias("cents"),
        )
    )
    measure_values = card_metrics.unpivot(
        [], ["last_day", "n", "cents"], "measure", "value"
    )
    # Safe to collect: three measures with five scores each give at most 15 rows.
    bands = _score_bands(measure_values).collect()
    latest_day = max(
        (band.highest for band in bands if band.measure == "last_day"), default=0
    )

    def score_measure(measure: str) -> Column:
        result = F.lit(1)
        for band in sorted(band for band in bands if band.measure == measure):
            result = F.when(F.col(measure) >= band.lowest, band.score).otherwise(result)
        return result

    return card_metrics.select(
        "card_id",
        (latest_day - F.col("last_day")).alias("recency_days"),
        "n",
        from_cents("cents").alias("total"),
        score_measure("last_day").alias("r_score"),
        score_measure("n").alias("f_score"),
        score_measure("cents").alias("m_score"),
    )


def _score_bands(measure_values: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` value for each measure and score."""
    ranked = with_running_measures(
        measure_values.groupBy("measure", "value").count(),
        ["measure"],
        ["value"],
        no_better=running_sum("count"),
        cards=group_sum("count"),
    )
    n_below = F.col("no_better") - F.col("count")
    score = integer_divide(n_below * TOP_SCORE, F.col("cards")) + 1
    return ranked.groupBy("measure", score.alias("score")).agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    )
