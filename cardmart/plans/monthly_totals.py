"""An incrementally maintained summary table by purchase month and category.

Installments keep their purchase date, so a new statement restates up to a year of past months.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import month_start
from cardmart.functions.money import grand_total, or_zero, total
from cardmart.model import Star
from cardmart.operators.charges import exclude_known_statements
from cardmart.operators.cleaning import clean_transactions
from cardmart.session import run_concurrently
from cardmart.sources.scratch import scratch_scope, stage
from cardmart.sources.store import Store

TOTALS = "monthly_totals"
COUNTED_STATEMENTS = "counted_statements"
SUMMARY_KEY = ["month_start", "category"]


def summarize_warehouse(star: Star, store: Store) -> None:
    """Initialize the summary from the fact table and record which statements it includes."""
    facts = star.facts.join(star.dates, "date_id").join(star.categories, "category_id")
    writes = [
        partial(store.replace, TOTALS, _summarize(facts)),
        partial(
            store.replace,
            COUNTED_STATEMENTS,
            star.facts.select("source_file").distinct(),
        ),
    ]
    store.publish(*run_concurrently(store.spark, writes))


def merge_statements(raw: DataFrame, store: Store) -> DataFrame:
    """Merge unprocessed statements into the summary without reading the fact table.

    Return each summary row with its before and after values and a status of ``new``, ``restated``
    or ``unchanged``.
    """
    before_df = store.read(TOTALS)
    with scratch_scope(store.spark):
        new_transactions = clean_transactions(
            exclude_known_statements(raw, store.read(COUNTED_STATEMENTS))
        )
        lines = stage(
            new_transactions.select(
                "source_file", "purchase_date", "category", "amount_brl"
            )
        )
        merged_df = (
            before_df.unionByName(_summarize(lines))
            .groupBy(SUMMARY_KEY)
            .agg(F.sum("n").alias("n"), grand_total().alias("total"))
        )
        writes = [
            partial(store.replace, TOTALS, merged_df),
            partial(
                store.append, COUNTED_STATEMENTS, lines.select("source_file").distinct()
            ),
        ]
        store.publish(*run_concurrently(store.spark, writes))
    return _compare_totals(before_df, store.read(TOTALS))


def _summarize(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(
        month_start("purchase_date").alias("month_start"), "category"
    ).agg(F.count("*").alias("n"), total().alias("total"))


def _compare_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("n_before"), "new")
        .when(F.col("n_before") == F.col("n"), "unchanged")
        .otherwise("restated")
    )
    return after_df.join(
        before_df.toDF(*SUMMARY_KEY, "n_before", "total_before"), SUMMARY_KEY, "left"
    ).select(
        *SUMMARY_KEY,
        F.zeroifnull("n_before").alias("n_before"),
        or_zero("total_before").alias("total_before"),
        F.col("n").alias("n_after"),
        F.col("total").alias("total_after"),
        status.alias("status"),
    )
