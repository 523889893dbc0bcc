"""Publish the standard reports and the flat export for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import month_label
from cardmart.functions.money import grand_total
from cardmart.model import CLEAN_FIELDS, Star
from cardmart.operators.joins import union_by_name
from cardmart.operators.star import with_natural_keys
from cardmart.reports.standard import REPORTS
from cardmart.session import run_concurrently
from cardmart.sources.store import Store

FLAT_TABLE = "flat_transactions"
UNKNOWN_MONTH = "unknown"


def run_reports(star: Star, output_dir: str) -> DataFrame:
    """Publish each standard report as a separate table in ``output_dir``, replacing the last run.

    Output files preserve each report's sort order. Returns the result of
    ``summarize_stored_reports``.
    """
    store = Store(star.facts.sparkSession, output_dir)
    write_jobs = (
        partial(store.replace, name, report(star)) for name, report in REPORTS.items()
    )
    store.publish(*run_concurrently(store.spark, write_jobs))
    return summarize_stored_reports(store)


def summarize_stored_reports(store: Store) -> DataFrame:
    """Return the number, name, row count and total amount of each stored report."""

    def summarize_report(report_no: int, name: str) -> DataFrame:
        report_df = store.read(name)
        return report_df.agg(
            F.lit(report_no).alias("report_no"),
            F.lit(name).alias("report"),
            F.count("*").alias("n_rows"),
            grand_total(
                "total" if "total" in report_df.columns else "amount_brl"
            ).alias("total"),
        )

    return union_by_name(
        summarize_report(report_no, name)
        for report_no, name in enumerate(REPORTS, start=1)
    )


def export_flat_transactions(star: Star, store: Store) -> DataFrame:
    """Publish and return a denormalized transactions table, partitioned by purchase month.

    Unlike the reports, it keeps rows with a null or unmatched foreign key, so its totals reconcile
    with the fact table.
    """
    month = F.coalesce(month_label("purchase_date"), F.lit(UNKNOWN_MONTH))
    flat_df = with_natural_keys(star.facts, star).select(
        "txn_id", month.alias("purchase_month"), *CLEAN_FIELDS, "source_file"
    )
    return store.save(FLAT_TABLE, flat_df, part=F.col("purchase_month"))
