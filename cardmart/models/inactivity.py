"""Predict which cards will become inactive."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import months_apart
from cardmart.model import Star
from cardmart.operators.spending import card_debits
from cardmart.sources.scratch import stage

# A card is inactive if it has no debits in this inclusive range of months after the snapshot.
OUTCOME_MONTHS = (2, 3)
REGULARIZATION = 0.001
DAYS_PER_MONTH = 30.4
# A card is assumed to have been opened this many days before its first purchase.
GRACE_DAYS = 7


def predict_card_inactivity(
    star: Star, month: date, training_months: int | None = None
) -> DataFrame:
    """Return the inactivity ``risk`` and the actual outcome for each card used in ``month``.

    A logistic regression is trained only on earlier months whose outcome was known by the end of
    ``month``. Later debits determine ``inactive`` and do not leak into the risk. Training uses all
    eligible months, or only the latest ``training_months`` if given.

    The model can only be fitted if the training set contains both classes. Otherwise the risk is
    the probability of no purchases in the outcome window at the card's usual activity rate.
    """
    offset = F.col("offset")
    max_train_offset = -OUTCOME_MONTHS[1]
    is_train = offset <= max_train_offset
    if training_months is not None:
        is_train &= offset > max_train_offset - training_months
    snapshots = stage(_build_snapshots(star, month).filter(is_train | (offset == 0)))
    snapshots = snapshots.withColumn("features", array_to_vector("features"))

    training = snapshots.filter(is_train).withColumn(
        "label", F.col("inactive").cast("double")
    )
    scored = snapshots.filter(offset == 0)
    if training.select("label").distinct().count() == 2:
        scored = (
            LogisticRegression(regParam=REGULARIZATION).fit(training).transform(scored)
        )
        risk = vector_to_array("probability")[1]
    else:
        outcome_days = (OUTCOME_MONTHS[1] - OUTCOME_MONTHS[0] + 1) * DAYS_PER_MONTH
        risk = F.exp(-F.col("pace") * outcome_days)
    return scored.select(
        "card_id", "n_recent", "inactive", F.round(risk, 6).alias("risk")
    )


def _build_snapshots(star: Star, month: date) -> DataFrame:
    """Build a month-end snapshot per card and active month, ``offset`` months from ``month``."""
    monthly_activity = (
        card_debits(star)
        .groupBy("card_id", months_apart("purchase_date", F.lit(month)).alias("offset"))
        .agg(
            F.count("*").alias("n_recent"),
            F.bit_count(F.bit_or(F.expr("1L << dayofmonth(purchase_date)"))).alias(
                "days"
            ),
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
        )
    )
    card_window = Window.partitionBy("card_id").orderBy("offset")

    def count_active_days(start: int, end: int) -> Column:
        return F.zeroifnull(F.sum("days").over(card_window.rangeBetween(start, end)))

    month_end = F.last_day("last_date")
    tenure = F.datediff(month_end, F.min("first_date").over(card_window)) + GRACE_DAYS
    recency = F.datediff(month_end, "last_date")
    activity_rate = count_active_days(-11, 0) / F.least(
        tenure, F.lit(12 * DAYS_PER_MONTH)
    )

    def compute_momentum(months_back: int) -> Column:
        expected = activity_rate * F.least(tenure, F.lit(months_back * DAYS_PER_MONTH))
        return F.log((count_active_days(1 - months_back, 0) + 0.5) / (expected + 0.5))

    features = F.array(
        *(F.log1p(count_active_days(-lag, -lag)) for lag in range(3)),
        *(compute_momentum(months_back) for months_back in (1, 2)),
        F.log("n_recent"),
        F.log(tenure),
        F.log(activity_rate),
        recency,
        recency * activity_rate,
    )
    return monthly_activity.select(
        "card_id",
        "offset",
        "n_recent",
        activity_rate.alias("pace"),
        features.alias("features"),
        (count_active_days(*OUTCOME_MONTHS) == 0).alias("inactive"),
    )
