"""Reconciliation of row counts and amounts between statements, the fact table and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import grand_total, or_zero, total
from cardmart.model import TOTAL_TYPE, Star
from cardmart.operators.cleaning import validate_lines, is_accepted
from cardmart.operators.joins import union_by_name
from cardmart.reports.standard import REPORTS

REPORTS_OF_ALL_TRANSACTIONS = (
    "spend_by_card",
    "holder_monthly_spend",
    "monthly_trend",
    "warehouse_summary",
)


def reconcile_with_source(raw_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Check per statement that the row count and amount read equal rejected plus loaded.

    Source totals are recomputed from the raw lines, so they are independent of the load.
    """
    source_totals = (
        validate_lines(raw_lines)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows_read"),
            F.count("reason").alias("rows_rejected"),
            total().alias("amount_read"),
            total(where=~is_accepted()).alias("amount_rejected"),
        )
    )
    loaded_totals = facts.groupBy("source_file").agg(
        F.count("*").alias("rows_loaded"), total().alias("amount_loaded")
    )
    count_cols = ("rows_read", "rows_rejected", "rows_loaded")
    amount_cols = ("amount_read", "amount_rejected", "amount_loaded")
    joined = source_totals.join(loaded_totals, "source_file", "full").select(
        "source_file",
        *(F.zeroifnull(name).alias(name) for name in count_cols),
        *(or_zero(name).alias(name) for name in amount_cols),
    )
    counts_match = F.col("rows_read") == F.col("rows_rejected") + F.col("rows_loaded")
    amounts_match = F.col("amount_read") == F.col("amount_rejected") + F.col(
        "amount_loaded"
    )
    return joined.withColumn("balanced", counts_match & amounts_match)


def reconcile_reports(star: Star) -> DataFrame:
    """Compute the count and amount each all-transaction report drops due to null or unknown ids."""
    reported = union_by_name(
        [
            REPORTS[name](star).agg(
                F.lit(name).alias("report"),
                F.zeroifnull(F.sum("n")).alias("report_n"),
                grand_total().alias("report_total"),
            )
            for name in REPORTS_OF_ALL_TRANSACTIONS
        ]
    )
    expected = star.facts.agg(
        F.count("*").alias("fact_n"), total().alias("fact_total")
    ).withColumn("report", F.explode(F.lit(list(REPORTS_OF_ALL_TRANSACTIONS))))
    count_diff = F.col("fact_n") - F.col("report_n")
    amount_diff = (F.col("fact_total") - F.col("report_total")).cast(TOTAL_TYPE)
    is_consistent = (count_diff == 0) & (amount_diff == 0)
    return reported.join(expected, "report").withColumns(
        {"lost_n": count_diff, "lost_total": amount_diff, "consistent": is_consistent}
    )
