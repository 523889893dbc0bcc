"""Spending trends by period and category."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import month_range, month_start
from cardmart.functions.money import cents, from_cents, payment_type
from cardmart.model import Star
from cardmart.operators.spending import dated_debits
from cardmart.sources.scratch import stage

PERIODS = ([], ["year"], ["year", "quarter"], ["year", "quarter", "month"])
BREAKDOWNS = ([], ["category"], ["payment_type"], ["category", "payment_type"])
CUBE_COLUMNS = ("year", "quarter", "month", "category", "payment_type")


def spend_cube(star: Star) -> DataFrame:
    """Compute dashboard subtotals of debits by period, category and payment type.

    Rolled-up columns are null. Distinct card counts are not additive, so card ids are stored in
    bitmaps, 64 ids per word. Aggregating those words into the 16 grouping sets is as exact as a
    distinct count at each level and shuffles several times less data.
    """
    word_index = F.shiftright("card_id", 6).alias("word")
    sums = [F.sum(name).alias(name) for name in ("n", "cents")]
    levels = [
        [*period, *breakdown, "word"]
        for period, breakdown in product(PERIODS, BREAKDOWNS)
    ]
    return (
        dated_debits(star)
        .join(star.categories, "category_id")
        .withColumn("payment_type", payment_type())
        .groupBy(*CUBE_COLUMNS, word_index)
        .agg(
            F.count("*").alias("n"),
            F.sum(cents()).alias("cents"),
            F.expr("bit_or(1L << int(card_id & 63))").alias("bits"),
        )
        .groupingSets(levels, *CUBE_COLUMNS, "word")
        .agg(*sums, F.bit_or("bits").alias("bits"))
        .groupBy(*CUBE_COLUMNS)
        .agg(
            F.sum("n").alias("n"),
            from_cents(F.sum("cents")).alias("total"),
            F.zeroifnull(F.sum(F.bit_count("bits"))).alias("cards"),
        )
    )


def category_growth(star: Star) -> DataFrame:
    """Compute monthly debits per category with month-over-month and year-over-year growth.

    A month without debits counts as 0, and growth from 0 is null.
    """
    monthly_spend = stage(
        dated_debits(star)
        .groupBy("category_id", month_start("purchase_date").alias("month_start"))
        .agg(F.sum(cents()).alias("cents"))
        .join(star.categories, "category_id")
        .groupBy("category", "month_start")
        .agg(F.sum("cents").alias("cents"))
    )
    months = monthly_spend.agg(
        month_range(F.min("month_start"), F.max("month_start"))
    ).scalar()
    month_spine = (
        monthly_spend.select("category")
        .distinct()
        .withColumn("months", months)
        .select("category", F.explode("months").alias("month_start"))
    )

    category_window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )

    def compute_growth(lag_months: int) -> Column:
        prior_cents = F.lag("cents", lag_months).over(category_window)
        return F.try_divide(F.col("cents") - prior_cents, prior_cents)

    return (
        month_spine.join(monthly_spend, ["category", "month_start"], "left")
        .fillna(0, "cents")
        .select(
            "category",
            "month_start",
            from_cents("cents").alias("total"),
            from_cents(F.sum("cents").over(ytd_window)).alias("year_to_date"),
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
        )
    )
