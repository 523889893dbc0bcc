"""Load jobs for a data directory. Each writes to a new scratch target and reads the result back."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.audits.validation import compare_sizes
from cardmart.model import DIM_MERCHANT, DIMENSION_IDS, LINE_KEY, Star
from cardmart.operators.cleaning import clean_transactions
from cardmart.operators.star import build_dimension, is_resolved, with_natural_keys
from cardmart.plans import (
    backfill,
    load,
    monthly_totals,
    reissues,
    reporting,
)
from cardmart.sources import warehouse
from cardmart.sources.archive import create_landing_folder
from cardmart.sources.database import configured_database
from cardmart.sources.scratch import new_scratch_path, create_scratch_store
from cardmart.sources.tables import read_lines, read_reissues, read_star

SCRATCH_SCHEMA = "cardmart_scratch"


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement files into a new warehouse and return all facts with natural keys."""
    star = _load_files(spark, data_dir)
    return with_natural_keys(star.facts, star)


def write_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the warehouse into a store, dimensions first, and return the copy's control totals."""
    store = create_scratch_store(spark, "warehouse")
    warehouse.write_warehouse(read_star(spark, data_dir), store)
    return warehouse.read_load_validation(store)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on a copy of the warehouse and return table sizes before and after."""
    store = create_scratch_store(spark, "warehouse")
    before = warehouse.write_warehouse(read_star(spark, data_dir), store)
    warehouse.register_views(store, SCRATCH_SCHEMA)
    after = load.full_refresh(read_lines(spark, data_dir), store)
    warehouse.register_views(store, SCRATCH_SCHEMA)
    return compare_sizes(before, after)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fifteen standard reports and return the size and total of each."""
    return reporting.run_reports(
        read_star(spark, data_dir), new_scratch_path(spark, "reports")
    )


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement files, write the fifteen reports and return the size and total of each."""
    return reporting.run_reports(
        _load_files(spark, data_dir), new_scratch_path(spark, "reports")
    )


def append_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new statements to a warehouse copy and return the new facts with natural keys."""
    store = create_scratch_store(spark, "warehouse")
    warehouse.write_warehouse(read_star(spark, data_dir), store)
    new_facts = load.append_statements(read_lines(spark, data_dir), store)
    return with_natural_keys(new_facts, warehouse.open_warehouse(store))


def backfill_statement_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill cleaned lines by statement month and return the ledger of completed batches."""
    return backfill.backfill(
        read_lines(spark, data_dir), create_scratch_store(spark, "history")
    )


def apply_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the original statements, apply their reissues and return the current transactions."""
    store = create_scratch_store(spark, "current")
    reissues.store_initial_revisions(read_lines(spark, data_dir), store)
    return reissues.apply_reissues(read_reissues(spark, data_dir), store)


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges each reissue added or removed, and the effect on the statement total."""
    return reissues.diff_reissues(
        read_lines(spark, data_dir), read_reissues(spark, data_dir)
    )


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly totals, merge in new lines and return the totals before and after."""
    store = create_scratch_store(spark, "summary")
    monthly_totals.summarize_warehouse(read_star(spark, data_dir), store)
    return monthly_totals.merge_statements(read_lines(spark, data_dir), store)


def export_flat_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as a denormalized table by purchase month and return its rows."""
    star = read_star(spark, data_dir)
    return reporting.export_flat_transactions(
        star, create_scratch_store(spark, "export")
    )


def _load_files(spark: SparkSession, data_dir: str) -> Star:
    source = create_landing_folder(spark, data_dir)
    target = new_scratch_path(spark, "warehouse")
    return load.load_warehouse(spark, source, target)
