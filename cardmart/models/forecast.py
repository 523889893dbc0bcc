"""Forecast monthly billed spend per category."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import month_start, months_apart
from cardmart.functions.money import cents, from_cents
from cardmart.functions.statement_names import filter_regular_statements
from cardmart.model import Star
from cardmart.operators.spending import debits
from cardmart.sources.scratch import stage

HORIZON_MONTHS = 3
BASELINE_MONTHS = 12
# Exponential decay factor: each month's weight relative to the following month.
DISCOUNT = 0.8
NEIGHBOUR_MONTHS = 2
OUTLIER_FACTOR = 1.5


def forecast_category_spend(
    star: Star, horizon: int = HORIZON_MONTHS, hold_out: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast each category's debits by due month, alongside the ``actual`` and a ``baseline``.

    The latest ``hold_out`` months are excluded from training; pass 0 to forecast future months.
    The baseline is the mean of the last twelve training months.

    A single category's monthly series is too noisy to show a trend, so the trend is fitted to the
    overall total and allocated to categories by their recent shares.
    """
    monthly = stage(
        filter_regular_statements(debits(star))
        .join(star.categories, "category_id")
        .groupBy("category", month_start("due_date").alias("month_start"))
        .agg(F.sum(cents()).alias("cents"))
    )
    latest_month = monthly.agg(F.max("month_start")).first()[0] or date.today()
    origin = F.add_months(F.lit(latest_month), -hold_out)
    age = F.col("age")
    history = monthly.withColumn("age", months_apart(origin, "month_start")).filter(
        age >= 0
    )

    # Safe to collect: one row per month.
    totals = dict(history.groupBy(age).agg(F.sum("cents")).collect())
    projected = F.lit(_forecast_totals(totals, horizon))
    share = F.sum(F.col("cents") * F.get(F.lit(_share_weights(totals)), age))
    baseline_total = F.sum(F.when(age < BASELINE_MONTHS, F.col("cents")).otherwise(0))
    return (
        history.groupBy("category")
        .agg(
            F.zeroifnull(share).alias("share"),
            (baseline_total / (100 * BASELINE_MONTHS)).alias("baseline"),
        )
        .select("*", F.posexplode(projected).alias("step", "projected"))
        .withColumn("month_start", F.add_months(origin, F.col("step") + 1))
        .join(monthly, ["category", "month_start"], "left")
        .select(
            "category",
            "month_start",
            from_cents("cents").alias("actual"),
            "baseline",
            F.round(F.col("share") * F.col("projected") / 100, 2).alias("forecast"),
        )
    )


def _forecast_totals(totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast monthly totals with a discounted least-squares fit to ``totals``, keyed by age.

    Outlier months, such as one with a single huge statement, are replaced by the rolling median.
    The slope is damped according to its signal-to-noise ratio, so a short or noisy history gives
    a nearly flat forecast.
    """
    ages = np.arange(max(totals, default=0) + 1)
    values = np.array([totals.get(age, 0) for age in ages], dtype=float)
    medians = np.array(
        [np.median(values[abs(ages - age) <= NEIGHBOUR_MONTHS]) for age in ages]
    )
    is_outlier = np.maximum(values, medians) > OUTLIER_FACTOR * np.minimum(
        values, medians
    )
    values, weights = np.where(is_outlier, medians, values), DISCOUNT**ages

    mean_age, level = np.average([ages, values], axis=1, weights=weights)
    x = (mean_age - ages) * np.sqrt(weights)
    y = (values - level) * np.sqrt(weights)
    [slope], *_ = np.linalg.lstsq(x[:, None], y)
    signal = max(len(ages) - 2, 0) * np.sum((slope * x) ** 2)
    noise = np.sum((y - slope * x) ** 2) + np.finfo(float).tiny
    future_x = mean_age + np.arange(1, horizon + 1)
    return (level + slope * signal / (signal + noise) * future_x).clip(min=0).tolist()


def _share_weights(totals: dict[int, int]) -> list[float]:
    """Return per-cent weights by age, for the discounted mean of a category's monthly shares."""
    total_weight = sum(DISCOUNT**age for age in sorted(totals))
    return [
        DISCOUNT**age / total_weight / totals[age] if age in totals else 0.0
        for age in range(max(totals, default=0) + 1)
    ]
