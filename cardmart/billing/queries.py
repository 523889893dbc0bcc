"""Billing queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.billing import balances, foreign, installments, repeats, settlement
from cardmart.operators.cleaning import clean_transactions
from cardmart.sources.scratch import stage
from cardmart.sources.tables import read_lines, read_star


def statement_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's charges, refunds, payments and running account balance."""
    return balances.statement_balances(read_star(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bill with the payment on the account's next statement."""
    return balances.payment_reconciliation(statement_balances(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's outstanding balance by time since billing."""
    return balances.receivables_aging(statement_balances(spark, data_dir))


def allocate_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments and refunds to charges in FIFO order and report open amounts."""
    return settlement.allocate_credits(read_star(spark, data_dir).facts)


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it reverses."""
    return settlement.match_refunds(read_star(spark, data_dir))


def installment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct installment plans, with missing installments and the unbilled amount."""
    return installments.installment_plans(read_star(spark, data_dir).facts)


def installment_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project installment charges for each account's next twelve statements."""
    return installments.installment_commitments(read_lines(spark, data_dir))


def billing_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new debits by purchase month and statement month."""
    return installments.billing_lag_matrix(
        clean_transactions(read_lines(spark, data_dir))
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges within each new statement, which may indicate double billing."""
    return repeats.duplicate_charges(
        stage(clean_transactions(read_lines(spark, data_dir)))
    )


def repeated_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates among new statements, such as re-downloads, and their totals."""
    return repeats.repeated_statements(clean_transactions(read_lines(spark, data_dir)))


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions: same merchant and price for at least three consecutive months."""
    return repeats.recurring_charges(read_star(spark, data_dir))


def subscription_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscription price changes, with the month and size of each change."""
    return repeats.subscription_price_changes(recurring_charges(spark, data_dir))


def daily_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a daily USD exchange rate from foreign transactions."""
    return foreign.daily_fx_rates(read_star(spark, data_dir))


def fx_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign transactions whose BRL amount does not match the USD amount and stated rate."""
    return foreign.fx_conversion_audit(read_star(spark, data_dir).facts)


def foreign_spend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's USD purchases into episodes, such as trips, and total their cost."""
    return foreign.foreign_spend_episodes(read_star(spark, data_dir))
