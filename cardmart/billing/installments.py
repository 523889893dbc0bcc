"""Installment purchase analyses. Every installment carries the original purchase date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import month_start, months_apart
from cardmart.functions.money import cents, from_cents, is_debit, total
from cardmart.functions.statement_names import (
    due_months,
    filter_regular_statements,
    filter_statement_month,
)
from cardmart.model import TOTAL_TYPE
from cardmart.operators.cleaning import clean_transactions

PLAN_KEY = ("card_id", "merchant_id", "date_id", "installment_count")
HORIZON_MONTHS = 12


def installment_plans(facts: DataFrame) -> DataFrame:
    """Summarize each plan's billed and remaining amounts and its missing or duplicate installments.

    Lines have no purchase id, so plans are keyed by card, merchant, date and installment count.
    The remaining amount uses the latest installment, as the first often absorbs rounding cents.
    """
    number = F.col("installment_no")
    count = F.col("installment_count")
    per_installment = (
        facts.filter(is_debit() & (count > 1) & number.between(1, count))
        .dropna(subset=PLAN_KEY)
        .groupBy(*PLAN_KEY, number)
        .agg(
            F.count("*").alias("lines"),
            F.sum(cents()).alias("cents"),
            F.max_by("amount_brl", "txn_id").alias("amount"),
        )
    )
    first_no = F.min(number)
    last_no = F.max(number)
    n_distinct = F.count("*")
    return per_installment.groupBy(*PLAN_KEY).agg(
        F.sum("lines").alias("n"),
        from_cents(F.sum("cents")).alias("billed"),
        first_no.alias("first_no"),
        last_no.alias("last_no"),
        (last_no - first_no + 1 - n_distinct).alias("n_missing"),
        (F.sum("lines") - n_distinct).alias("n_repeated"),
        ((count - last_no) * F.max_by("amount", number))
        .cast(TOTAL_TYPE)
        .alias("remaining"),
    )


def installment_commitments(raw: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Project future installment charges by account and month from the latest statements."""
    number = F.col("installment_no")
    count = F.col("installment_count")
    active_plans = (
        _latest_statements(raw)
        .filter(is_debit() & (number >= 1) & (number < count))
        .groupBy(
            "account",
            "due_date",
            F.least(count - number, F.lit(horizon)).alias("months"),
        )
        .agg(F.count("*").alias("n"), F.sum(cents()).alias("cents"))
    )
    return (
        active_plans.withColumn("ahead", F.explode(F.sequence(F.lit(1), "months")))
        .groupBy(
            "account",
            F.add_months(month_start("due_date"), "ahead").alias("month_start"),
        )
        .agg(F.sum("n").alias("n"), from_cents(F.sum("cents")).alias("total"))
    )


def billing_lag_matrix(lines: DataFrame) -> DataFrame:
    """Aggregate debits by purchase and statement month, with their share of the statement month.

    Explains why monthly totals differ between reports (by purchase date) and bills (by due date).
    """
    matrix = (
        filter_regular_statements(lines.filter(is_debit()))
        .groupBy(
            month_start("purchase_date").alias("purchase_month"),
            month_start("due_date").alias("statement_month"),
        )
        .agg(
            F.count("*").alias("n"),
            total().alias("total"),
            total(where=F.col("installment_count") > 1).alias("installment_total"),
        )
    )
    billed_total = F.sum("total").over(Window.partitionBy("statement_month"))
    return matrix.select(
        "purchase_month",
        "statement_month",
        months_apart("statement_month", "purchase_month").alias("lag_months"),
        "n",
        "total",
        "installment_total",
        (F.col("total") / billed_total.cast("double")).alias("share"),
    )


def _latest_statements(raw: DataFrame) -> DataFrame:
    """Return the latest non-empty month's transactions, without cleaning earlier months."""
    lines = clean_transactions(raw)
    # Safe to collect: there is only one row per calendar month.
    for (month,) in sorted(due_months(raw).collect(), reverse=True):
        latest = filter_statement_month(lines, month)
        if not latest.isEmpty():
            return latest
    return filter_regular_statements(lines.limit(0))
