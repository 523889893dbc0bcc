"""Streaming aggregations that maintain running totals, with one state row per month or day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import grand_total, is_credit, is_debit, total
from cardmart.operators.cleaning import validate_lines, clean_transactions, is_accepted
from cardmart.sources.store import Draft, Store
from cardmart.streaming.sink import Stream

MONTHLY_TREND = "monthly_trend"
ARRIVAL_WINDOWS = "arrival_windows"
WINDOW_DAYS = 7
STATE_PARTITIONS = 2


def track_monthly_trend(raw_lines: DataFrame, store: Store) -> Stream:
    """Maintain ``monthly_trend``: net spending, debits and credits per purchase month."""
    monthly_totals = (
        clean_transactions(raw_lines)
        .groupBy(
            F.year("purchase_date").alias("year"),
            F.month("purchase_date").alias("month"),
        )
        .agg(
            F.count("*").alias("n"),
            total().alias("total"),
            total(where=is_debit()).alias("debits"),
            total(where=is_credit()).alias("credits"),
        )
    )

    def write_batch(all_months: DataFrame) -> list[Draft]:
        return [store.replace(MONTHLY_TREND, all_months)]

    return Stream(monthly_totals, store, write_batch, "complete", STATE_PARTITIONS)


def track_arrivals(
    raw_lines: DataFrame, store: Store, window_days: int = WINDOW_DAYS
) -> Stream:
    """Maintain ``arrival_windows``: line and rejection counts over sliding windows.

    Windows span ``window_days`` and slide by one day. Lines are pre-aggregated by arrival date,
    so only the daily totals are exploded into windows.
    """
    daily_totals = (
        validate_lines(raw_lines)
        .groupBy(F.col("received_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count("reason").alias("n_rejected"),
            total(where=is_accepted()).alias("total"),
        )
    )

    def write_batch(all_days: DataFrame) -> list[Draft]:
        n_lines = F.sum("n_lines")
        n_rejected = F.sum("n_rejected")
        windows = (
            all_days.withColumn("days_back", F.explode(F.lit(list(range(window_days)))))
            .groupBy(F.date_sub("day", "days_back").alias("window_start"))
            .agg(
                n_lines.alias("n_lines"),
                n_rejected.alias("n_rejected"),
                (n_rejected / n_lines).alias("reject_rate"),
                grand_total().alias("total"),
            )
        )
        return [store.replace(ARRIVAL_WINDOWS, windows)]

    return Stream(daily_totals, store, write_batch, "complete", STATE_PARTITIONS)
