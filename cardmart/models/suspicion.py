"""Rank purchases that are anomalous for their card.

Four signals are modelled per card, and each gives a purchase an anomaly score: roughly its negative
log-likelihood. A purchase is excluded from the baseline it is scored against (leave-one-out), and
a card with few purchases is scored mostly against the prior from all cards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.money import is_foreign
from cardmart.model import DIMENSION_IDS, Star
from cardmart.operators.joins import lookup_join, union_by_name
from cardmart.operators.running import add_row_numbers
from cardmart.operators.spending import card_debits
from cardmart.operators.star import with_natural_keys
from cardmart.sources.scratch import stage

MIN_SCORE = 7.0
# Weight of the prior from all cards, as a pseudo-count of the card's own purchases.
PRIOR_WEIGHT = 10
# Lower bound on the standard deviation of log prices within a category.
MIN_SPREAD = 0.25
# Days with an anomaly score at or below this threshold are treated as normal.
EVERYDAY = 1.0
# Legitimate travel triggers the last three signals at once, so each gets half weight.
SCORE_WEIGHTS = {"amount": 1.0, "merchant": 0.5, "rhythm": 0.5, "currency": 0.5}
DETAIL_COLUMNS = (
    "txn_id",
    *DIMENSION_IDS,
    "amount_brl",
    "amount_usd",
    "installment_label",
)


def detect_suspicious_activity(star: Star, min_score: float = MIN_SCORE) -> DataFrame:
    """Return purchases with a total anomaly score of at least ``min_score``, ranked highest first.

    ``reason`` names the strongest signal:

    * ``amount``: the total of all installments is far above what the card pays in such a category.
    * ``merchant``: a merchant used on no other day, in a category that is rare for the card.
    * ``rhythm``: a merchant used on no other day, on an unusually busy day or after a long gap.
    * ``currency``: a dollar purchase on a card that rarely has them.
    """
    purchases = _compute_price_deviations(star)
    enriched = lookup_join(
        purchases, _build_spending_profiles(purchases), ["card_id", "kind"]
    )
    enriched = lookup_join(
        enriched, _find_anomalous_days(purchases), ["card_id", "purchase_date"], "left"
    )
    signal_scores = {
        "amount": _amount_anomaly_score(),
        "merchant": _rarity_score("kind_n", "kind_share"),
        "rhythm": F.zeroifnull("rhythm"),
        "currency": F.when(
            is_foreign(), _rarity_score("foreign_n", "foreign_share")
        ).otherwise(0),
    }
    weighted = (
        (signal_scores[signal] * SCORE_WEIGHTS[signal]).alias(signal)
        for signal in SCORE_WEIGHTS
    )
    score = sum(F.col(signal) for signal in SCORE_WEIGHTS)
    candidates = stage(
        enriched.select(*DETAIL_COLUMNS, *weighted).filter(score >= min_score)
    )

    top_signal = F.greatest(
        *(
            F.struct(F.col(signal).alias("size"), F.lit(signal).alias("habit"))
            for signal in SCORE_WEIGHTS
        )
    )
    flagged = (
        _suppress_repeat_merchant_scores(candidates, purchases)
        .filter(score >= min_score)
        .select(
            *DETAIL_COLUMNS,
            F.round(score, 3).alias("score"),
            top_signal["habit"].alias("reason"),
            *(
                F.round(signal, 3).alias(f"{signal}_surprise")
                for signal in SCORE_WEIGHTS
            ),
        )
    )
    ranked = add_row_numbers(flagged, [F.desc("score"), "txn_id"], "position")
    result = with_natural_keys(ranked, star).drop("date_id", "category_id")
    return result.select("position", *result.drop("position").columns)


def _compute_price_deviations(star: Star) -> DataFrame:
    """Return one row per purchase with ``deviation``, its log-price z-score within its ``kind``.

    ``kind`` is a non-null join key for the category, so unknown categories also form a group.
    """
    purchases = stage(
        _deduplicate_installments(card_debits(star))
        .join(star.categories, "category_id", "left")
        .select(
            *DETAIL_COLUMNS,
            "purchase_date",
            "log_price",
            F.xxhash64("category").alias("kind"),
        )
    )
    category_stats = stage(
        purchases.groupBy("kind").agg(
            F.count("*").alias("n"),
            F.count_if(is_foreign()).alias("foreign"),
            F.avg("log_price").alias("usual"),
            F.greatest(F.stddev_pop("log_price"), F.lit(MIN_SPREAD)).alias("spread"),
        )
    )
    baselines = category_stats.select(
        "kind",
        "usual",
        "spread",
        (F.col("n") / category_stats.agg(F.sum("n")).scalar()).alias("kind_share"),
        category_stats.agg(F.sum("foreign") / F.sum("n"))
        .scalar()
        .alias("foreign_share"),
    )
    z_score = (F.col("log_price") - F.col("usual")) / F.col("spread")
    return purchases.join(baselines, "kind").withColumn("deviation", z_score)


def _deduplicate_installments(charges: DataFrame) -> DataFrame:
    """Keep the lowest-numbered installment present for each purchase and add ``log_price``.

    Installments share a purchase date, and the price is their total. Monthly fees are numbered the
    same way, but their dates advance with their numbers, and each counts as a separate purchase.
    """
    number = F.col("installment_no")
    count = F.col("installment_count")
    is_installment = F.coalesce((count > 1) & number.isNotNull(), F.lit(False))
    installments = charges.filter(is_installment).withColumn(
        "seller", F.xxhash64("merchant_id")
    )
    plan_keys = ["card_id", "seller", "installment_count"]
    plans = installments.groupBy(*plan_keys, "purchase_date").agg(
        F.min(number).alias("first_no"),
        (F.min(number) == F.max(number)).alias("is_lone"),
    )
    # Fees in the same series have the same value of month minus installment number.
    month_index = 12 * F.year("purchase_date").cast("bigint") + F.month("purchase_date")
    series_window = Window.partitionBy(*plan_keys, month_index - F.col("first_no"))
    singleton_no = F.when(F.col("is_lone"), F.col("first_no"))
    is_fee = F.col("is_lone") & (
        F.min(singleton_no).over(series_window)
        < F.max(singleton_no).over(series_window)
    )
    plans = plans.withColumn("payments", F.when(is_fee, 1).otherwise(count))

    first_installments = lookup_join(
        installments, plans, [*plan_keys, "purchase_date"]
    ).filter(number == F.col("first_no"))
    price = F.col("amount_brl").cast("double") * F.coalesce("payments", F.lit(1))
    return union_by_name(
        [charges.filter(~is_installment), first_installments]
    ).withColumn("log_price", F.log(price))


def _build_spending_profiles(purchases: DataFrame) -> DataFrame:
    """Return the purchase count per card and ``kind``, along with card-level totals."""
    aggs = {
        "card_n": F.count("*"),
        "foreign_n": F.count_if(is_foreign()),
        "deviations": F.sum("deviation"),
        "squares": F.sum(F.col("deviation") ** 2),
    }
    per_category = purchases.groupBy("card_id", "kind").agg(
        *(aggs[name].alias(name) for name in aggs)
    )
    card_window = Window.partitionBy("card_id")
    return per_category.select(
        "card_id",
        "kind",
        F.col("card_n").alias("kind_n"),
        *(F.sum(name).over(card_window).alias(name) for name in aggs),
    )


def _find_anomalous_days(purchases: DataFrame) -> DataFrame:
    """Find days when a card was used at unusually many merchants or after a long gap."""
    day = F.col("purchase_date")
    extra_merchants = F.col("further")
    card_window = Window.partitionBy("card_id")
    daily_activity = (
        purchases.groupBy("card_id", day)
        .agg(F.greatest(F.count_distinct("merchant_id") - 1, F.lit(0)).alias("further"))
        .withColumn("pause", F.datediff(day, F.lag(day).over(card_window.orderBy(day))))
    )

    def leave_one_out_mean(column: str) -> Column:
        """Return the card's mean with this day's value replaced by 1, which keeps it positive."""
        other_days_sum = F.sum(column).over(card_window) - F.col(column)
        return F.try_divide(other_days_sum + 1, F.count(column).over(card_window))

    # Merchants after the day's first are modelled as Poisson; gaps have a much heavier tail.
    expected = leave_one_out_mean("further")
    burst_score = F.when(
        extra_merchants > expected,
        extra_merchants * F.log(extra_merchants / expected)
        - extra_merchants
        + expected,
    )
    has_history = F.count("pause").over(card_window) > PRIOR_WEIGHT
    gap_score = F.when(
        has_history, F.log1p(F.col("pause") / leave_one_out_mean("pause"))
    )
    score = F.zeroifnull(burst_score) + F.zeroifnull(gap_score)
    return daily_activity.select("card_id", day, score.alias("rhythm")).filter(
        F.col("rhythm") > EVERYDAY
    )


def _suppress_repeat_merchant_scores(
    candidates: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Zero the ``merchant`` and ``rhythm`` scores if the card used the merchant on other days."""
    join_keys = ["card_id", "merchant_id"]
    is_repeat = F.min("purchase_date") < F.max("purchase_date")
    repeat_pairs = (
        purchases.groupBy(join_keys)
        .agg(is_repeat.alias("is_regular"))
        .filter("is_regular")
    )
    adjusted_scores = {
        signal: F.when(F.col("is_regular"), 0).otherwise(F.col(signal))
        for signal in ("merchant", "rhythm")
    }
    return lookup_join(candidates, repeat_pairs, join_keys, "left").withColumns(
        adjusted_scores
    )


def _amount_anomaly_score() -> Column:
    deviation = F.col("deviation")
    weight = F.col("card_n") - 1 + PRIOR_WEIGHT
    mean = (F.col("deviations") - deviation) / weight
    variance = (F.col("squares") - deviation**2 + PRIOR_WEIGHT) / weight - mean**2
    return F.greatest(deviation - mean, F.lit(0)) ** 2 / (2 * variance)


def _rarity_score(count_col: str, prior_col: str) -> Column:
    smoothed_count = F.col(count_col) - 1 + PRIOR_WEIGHT * F.col(prior_col)
    return F.log((F.col("card_n") - 1 + PRIOR_WEIGHT) / smoothed_count)
