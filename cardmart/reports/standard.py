"""The fifteen standard reports, computed from the star schema.

Common rules:

* Transactions with a null or unmatched foreign key to a dimension the report uses are excluded.
* Reports group by attribute value, so a name stored under two ids is reported once.
* Periods are based on the purchase date. Every installment carries the original purchase date.
* Credits include both refunds and bill payments, and keep their negative sign.

The card and merchant dimensions grow with the data and have hot keys. To avoid join skew, reports
pre-aggregate the facts by id before joining to the dimension. Rows with equal sort keys land in
the same partition, so large reports add tiebreaker columns to the sort.
"""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.money import (
    cents,
    from_cents,
    grand_total,
    is_credit,
    is_debit,
    is_foreign,
    mean,
    payment_type,
    total,
)
from cardmart.model import DIM_CARD, DIM_CATEGORY, DIM_MERCHANT, Star
from cardmart.operators.joins import count_keys, salted_join
from cardmart.operators.spending import dated_debits, debits
from cardmart.operators.star import filter_orphan_facts

TOP_CATEGORIES = 10
TOP_MERCHANTS = 15
MONTH_COLUMNS = ("year", "month", "month_name")


def spend_by_card(star: Star) -> DataFrame:
    """Return net spending, debits, credits and mean amount per card, largest total first."""
    subtotals_df = _summarize(star.facts, "card_id").join(star.cards, "card_id")
    return (
        _roll_up(subtotals_df, "holder", "card_last4")
        .select("holder", "card_last4", "n", "total", "debits", "credits", _mean())
        .orderBy(F.desc("total"), "holder", "card_last4")
    )


def holder_monthly_spend(star: Star) -> DataFrame:
    """Return net spending per cardholder and purchase month, across all of their cards."""
    subtotals_df = _summarize(
        star.facts.join(star.dates, "date_id"), "card_id", *MONTH_COLUMNS
    )
    return (
        _roll_up(subtotals_df.join(star.cards, "card_id"), "holder", *MONTH_COLUMNS)
        .select("holder", *MONTH_COLUMNS, "n", "total")
        .orderBy("holder", "year", "month")
    )


def top_categories(star: Star, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by total debits, breaking ties by name in ascending order."""
    subtotals_df = _summarize(debits(star), "category_id").join(
        star.categories, "category_id"
    )
    return _top_by_total(subtotals_df, "category", limit)


def monthly_trend(star: Star) -> DataFrame:
    """Return net spending, debits and credits per purchase month."""
    daily_df = _summarize(star.facts, "date_id").join(star.dates, "date_id")
    return (
        _roll_up(daily_df, *MONTH_COLUMNS)
        .select(*MONTH_COLUMNS, "n", "total", "debits", "credits")
        .orderBy("year", "month")
    )


def holder_comparison(star: Star) -> DataFrame:
    """Return total debits, ticket sizes and cards used per cardholder, largest total first."""
    subtotals_df = _summarize(debits(star), "card_id").join(star.cards, "card_id")
    return (
        _roll_up(subtotals_df, "holder", cards=F.count_distinct("card_last4"))
        .select("holder", "n", "total", _mean(), "min_amount", "max_amount", "cards")
        .orderBy(F.desc("total"), "holder")
    )


def top_merchants(star: Star, limit: int = TOP_MERCHANTS) -> DataFrame:
    """Return the top merchants by total debits, breaking ties by name in ascending order."""
    subtotals_df = _summarize(debits(star), "merchant_id").join(
        star.merchants, "merchant_id"
    )
    return _top_by_total(subtotals_df, "merchant", limit)


def payment_type_mix(star: Star) -> DataFrame:
    """Compare single-payment and installment debits, largest total first."""
    return (
        _summarize(debits(star), payment_type().alias("payment_type"))
        .select("payment_type", "n", "total", _mean())
        .orderBy(F.desc("total"))
    )


def installment_distribution(star: Star) -> DataFrame:
    """Return debits per installment count and raw label, so ``1/3`` and ``2/3`` are two rows."""
    installments_df = debits(star).filter(F.col("installment_count").isNotNull())
    return (
        _summarize(installments_df, "installment_count", "installment_label")
        .select("installment_count", "installment_label", "n", "total")
        .orderBy("installment_count", F.desc("n"))
    )


def weekday_spend(star: Star) -> DataFrame:
    """Return debits per day of the week, highest transaction count first."""
    daily_df = _summarize(debits(star), "date_id").join(star.dates, "date_id")
    return (
        _roll_up(daily_df, "weekday", "day_name")
        .select("weekday", "day_name", "n", "total", _mean())
        .orderBy(F.desc("n"))
    )


def credits_by_holder(star: Star) -> DataFrame:
    """Return credits per cardholder, largest absolute total first.

    Credits are negative, so the largest credit is the minimum amount.
    """
    subtotals_df = _summarize(star.facts.filter(is_credit()), "card_id").join(
        star.cards, "card_id"
    )
    return (
        _roll_up(subtotals_df, "holder")
        .select("holder", "n", "total", F.col("min_amount").alias("largest_credit"))
        .orderBy("total", "holder")
    )


def credits_by_category(star: Star) -> DataFrame:
    """Return credits per category, largest absolute total first."""
    subtotals_df = _summarize(star.facts.filter(is_credit()), "category_id")
    return (
        _roll_up(subtotals_df.join(star.categories, "category_id"), "category")
        .select("category", "n", "total")
        .orderBy("total")
    )


def foreign_transactions(star: Star) -> DataFrame:
    """Return all USD transactions, including refunds, sorted by month and cardholder."""
    foreign_df = star.facts.filter(is_foreign())
    joined_df = foreign_df.join(star.dates, "date_id")
    for dimension_df, join_keys in (
        (star.cards, ["card_id"]),
        (star.merchants, ["merchant_id"]),
    ):
        joined_df = salted_join(
            joined_df,
            dimension_df,
            join_keys,
            ["txn_id"],
            counts=count_keys(foreign_df, join_keys),
        )
    report_df = joined_df.select(
        "holder", *MONTH_COLUMNS, "merchant", "amount_usd", "fx_rate", "amount_brl"
    )
    return report_df.orderBy("year", "month", "holder", "txn_id")


def holder_category_rank(star: Star) -> DataFrame:
    """Rank each cardholder's categories by total debits. Ties share a rank and leave a gap."""
    subtotals_df = _summarize(debits(star), "card_id", "category_id")
    joined_df = subtotals_df.join(star.categories, "category_id").join(
        star.cards, "card_id"
    )
    ranking = F.rank().over(Window.partitionBy("holder").orderBy(F.desc("total")))
    return (
        _roll_up(joined_df, "holder", "category")
        .select("holder", "category", "n", "total", ranking.alias("ranking"))
        .orderBy("holder", "ranking")
    )


def quarterly_category_spend(star: Star) -> DataFrame:
    """Return debits per quarter and category, largest total first within each quarter."""
    subtotals_df = _summarize(dated_debits(star), "year", "quarter", "category_id")
    return (
        _roll_up(
            subtotals_df.join(star.categories, "category_id"),
            "year",
            "quarter",
            "category",
        )
        .select("year", "quarter", "category", "n", "total")
        .orderBy("year", "quarter", F.desc("total"))
    )


def warehouse_summary(star: Star) -> DataFrame:
    """Return one row of summary metrics. With no transactions, counts are 0 and the rest are null.

    Grouping sets aggregate the facts by date and category, by card and by merchant in a single
    pass, with partial aggregation before any shuffle.
    """
    matched_df = star.facts.join(star.dates, "date_id")
    for dimension in (DIM_CATEGORY, DIM_CARD, DIM_MERCHANT):
        matched_df = filter_orphan_facts(matched_df, star, dimension)

    grouping_sets = [["purchase_date", "category_id"], ["card_id"], ["merchant_id"]]
    brl_cents = F.col("brl")
    subtotals_df = (
        matched_df.withColumns({"brl": cents(), "usd": cents("amount_usd")})
        .groupingSets(grouping_sets, *chain(*grouping_sets))
        .agg(
            F.count("*").alias("n"),
            F.count_if(brl_cents > 0).alias("n_debits"),
            F.sum(F.greatest(brl_cents, F.lit(0))).alias("debits"),
            F.sum(F.least(brl_cents, F.lit(0))).alias("credits"),
            F.sum("usd").alias("usd"),
        )
    )
    n, n_debits, debit_cents, credit_cents, usd_cents = (
        F.sum(F.when(F.isnotnull("category_id"), F.col(name)))
        for name in ("n", "n_debits", "debits", "credits", "usd")
    )
    return subtotals_df.agg(
        F.zeroifnull(n).alias("n"),
        F.size(F.collect_set("purchase_date")).cast("bigint").alias("dates"),
        F.count("card_id").alias("cards"),
        F.size(F.collect_set("category_id")).cast("bigint").alias("categories"),
        F.count("merchant_id").alias("merchants"),
        F.when(n > 0, from_cents(debit_cents + credit_cents)).alias("total"),
        F.when(n > 0, from_cents(debit_cents)).alias("debits"),
        F.when(n > 0, from_cents(credit_cents)).alias("credits"),
        F.when(n > 0, from_cents(usd_cents)).alias("total_usd"),
        mean(from_cents(debit_cents), n_debits).alias("mean_debit"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )


REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        spend_by_card,
        holder_monthly_spend,
        top_categories,
        monthly_trend,
        holder_comparison,
        top_merchants,
        payment_type_mix,
        installment_distribution,
        weekday_spend,
        credits_by_holder,
        credits_by_category,
        foreign_transactions,
        holder_category_rank,
        quarterly_category_spend,
        warehouse_summary,
    )
}


def _summarize(facts_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate all measures per group. Spark prunes any that the report does not select."""
    return facts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        total().alias("total"),
        total(where=is_debit()).alias("debits"),
        total(where=is_credit()).alias("credits"),
        F.min("amount_brl").alias("min_amount"),
        F.max("amount_brl").alias("max_amount"),
    )


def _roll_up(
    subtotals_df: DataFrame, *group_cols: str, **extra_measures: Column
) -> DataFrame:
    """Re-aggregate the measures from ``_summarize`` to a coarser grain."""
    return subtotals_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        *(
            grand_total(amount_col).alias(amount_col)
            for amount_col in ("total", "debits", "credits")
        ),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        *(measure.alias(name) for name, measure in extra_measures.items()),
    )


def _top_by_total(subtotals_df: DataFrame, group_col: str, limit: int) -> DataFrame:
    totals_df = _roll_up(subtotals_df, group_col).select(
        group_col, "n", "total", _mean()
    )
    return totals_df.orderBy(F.desc("total"), group_col).limit(limit)


def _mean() -> Column:
    return mean(F.col("total"), F.col("n")).alias("mean")
