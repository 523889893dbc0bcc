"""Entry points that run the audits against a data directory.

Audits that materialize rows write them to a scratch store.
"""

from pyspark.sql import DataFrame, SparkSession

from cardmart.audits import intake, profile, reconciliation, validation
from cardmart.operators.cleaning import clean_transactions
from cardmart.sources.archive import create_landing_folder
from cardmart.sources.scratch import create_scratch_store, stage
from cardmart.sources.tables import read_archive, read_lines, read_star


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table."""
    return validation.row_counts(read_star(spark, data_dir))


def audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warehouse's net, debit and credit totals."""
    return validation.totals(read_star(spark, data_dir).facts)


def audit_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions per statement, sorted by file name."""
    return validation.rows_per_file(read_star(spark, data_dir).facts).orderBy(
        "source_file"
    )


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts, amount totals and transactions per statement in one DataFrame."""
    return validation.validate_load(read_star(spark, data_dir))


def audit_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header status of each file in the landing folder."""
    return intake.file_headers(read_archive(spark, data_dir))


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often cleaning applies a default or coerces an unparsable value to zero."""
    return intake.cleaning_rule_counts(read_lines(spark, data_dir))


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned lines, then reconcile the staged rows with the source, per statement."""
    raw_lines = read_lines(spark, data_dir)
    return reconciliation.reconcile_with_source(
        raw_lines, stage(clean_transactions(raw_lines))
    )


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact row count and amount missing from each all-transaction report."""
    return reconciliation.reconcile_reports(read_star(spark, data_dir))


def profile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each warehouse column: row, null and distinct counts, min, max and mode."""
    return profile.profile_warehouse(read_star(spark, data_dir))
