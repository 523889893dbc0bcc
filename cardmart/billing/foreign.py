"""USD purchases: daily FX rates, conversion mismatches and foreign spend episodes."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.money import CENT, grand_total, is_foreign, rounded_ratio, total
from cardmart.model import RATE_TYPE, TOTAL_TYPE, Star
from cardmart.operators.joins import lookup_join
from cardmart.operators.spending import card_debits

# Maximum rounding error per dollar for a rate printed with two decimal places.
RATE_TOLERANCE = Decimal("0.005")
EPISODE_GAP_DAYS = 7


def daily_fx_rates(star: Star) -> DataFrame:
    """Compute the average FX rate charged on each calendar day, weighted by USD amount.

    Days without foreign transactions are forward-filled; ``observed_on`` is the rate's source date.
    """
    rate = rounded_ratio(
        F.sum(F.col("amount_usd") * F.col("fx_rate")), F.sum("amount_usd"), 4
    )
    observed_rates = (
        star.facts.filter(is_foreign() & (F.col("fx_rate") > 0))
        .join(star.dates, "date_id")
        .groupBy(F.col("purchase_date").alias("observed_on"))
        .agg(
            F.count("*").alias("n"),
            total("amount_usd").alias("usd"),
            rate.alias("rate"),
        )
    )
    # An unpartitioned window is safe here: at most one row per day, whatever the data volume.
    next_observed = F.lead("observed_on").over(Window.orderBy("observed_on"))
    days_to_fill = F.coalesce(F.datediff(next_observed, "observed_on") - 1, F.lit(0))
    is_observed = F.col("age") == 0
    return (
        observed_rates.withColumn("idle_days", days_to_fill)
        .withColumn("age", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            F.date_add("observed_on", "age").alias("rate_date"),
            F.when(is_observed, F.col("n")).otherwise(0).alias("n"),
            F.when(is_observed, F.col("usd"))
            .otherwise(0)
            .cast(TOTAL_TYPE)
            .alias("usd"),
            F.col("rate").cast(RATE_TYPE),
            "observed_on",
        )
    )


def fx_conversion_audit(facts: DataFrame) -> DataFrame:
    """Find foreign transactions with no rate, or a BRL amount outside tolerance of USD * rate."""
    expected_brl = F.round(F.col("amount_usd") * F.col("fx_rate"), 2)
    difference = F.abs("amount_brl") - expected_brl
    problem = F.when(F.col("fx_rate") <= 0, "no_rate").when(
        F.abs(difference) > F.col("amount_usd") * RATE_TOLERANCE + CENT, "mismatch"
    )
    return facts.filter(is_foreign() & problem.isNotNull()).select(
        "txn_id",
        "amount_usd",
        "fx_rate",
        "amount_brl",
        expected_brl.cast(TOTAL_TYPE).alias("expected_brl"),
        difference.cast(TOTAL_TYPE).alias("difference"),
        problem.alias("problem"),
    )


def foreign_spend_episodes(star: Star, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Sessionize each card's USD purchases into episodes, such as trips.

    A gap longer than ``gap_days`` starts a new episode. The window runs over each card's distinct
    purchase dates, never over individual purchases.
    """
    purchases = card_debits(star).filter(is_foreign())
    day = F.col("purchase_date")
    card_window = Window.partitionBy("card_id").orderBy(day)
    is_same_episode = F.datediff(day, F.lag(day).over(card_window)) <= gap_days
    episode_days = (
        purchases.select("card_id", day)
        .distinct()
        .withColumn("opening", F.when(is_same_episode, None).otherwise(day))
        .select("card_id", day, F.max("opening").over(card_window).alias("first_date"))
    )
    visits = purchases.groupBy("card_id", day, "merchant_id").agg(
        F.count("*").alias("n"),
        total("amount_usd").alias("usd"),
        total().alias("total"),
    )
    return (
        lookup_join(visits, episode_days, ["card_id", "purchase_date"])
        .groupBy("card_id", "first_date")
        .agg(
            F.max(day).alias("last_date"),
            F.sum("n").alias("n"),
            F.count_distinct("merchant_id").alias("merchants"),
            grand_total("usd").alias("usd"),
            grand_total().alias("total"),
        )
    )
