"""Run the standard reports against the warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.reports import standard
from cardmart.sources.tables import read_star


def spend_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spending, debits, credits and mean amount per card."""
    return standard.spend_by_card(read_star(spark, data_dir))


def holder_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spending per cardholder and purchase month."""
    return standard.holder_monthly_spend(read_star(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by total debits."""
    return standard.top_categories(read_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spending, debits and credits per purchase month."""
    return standard.monthly_trend(read_star(spark, data_dir))


def holder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cardholders by total debits, ticket size and number of cards used."""
    return standard.holder_comparison(read_star(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen merchants by total debits."""
    return standard.top_merchants(read_star(spark, data_dir))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare single-payment and installment debits."""
    return standard.payment_type_mix(read_star(spark, data_dir))


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits per installment count and label."""
    return standard.installment_distribution(read_star(spark, data_dir))


def weekday_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits per day of the week."""
    return standard.weekday_spend(read_star(spark, data_dir))


def credits_by_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits (refunds and bill payments) per cardholder."""
    return standard.credits_by_holder(read_star(spark, data_dir))


def credits_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits (refunds and bill payments) per category."""
    return standard.credits_by_category(read_star(spark, data_dir))


def foreign_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all USD transactions."""
    return standard.foreign_transactions(read_star(spark, data_dir))


def holder_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cardholder's categories by total debits."""
    return standard.holder_category_rank(read_star(spark, data_dir))


def quarterly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits per quarter and category."""
    return standard.quarterly_category_spend(read_star(spark, data_dir))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of counts, totals and the date range."""
    return standard.warehouse_summary(read_star(spark, data_dir))
