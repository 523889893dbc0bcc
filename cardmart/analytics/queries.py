"""Entry points that run the analytics queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.analytics import baskets, cards, estimates, merchants, scrutiny, trends
from cardmart.operators.cleaning import clean_transactions
from cardmart.sources.scratch import create_scratch_store
from cardmart.sources.tables import read_lines, read_star


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard subtotals of debits by period, category and payment type."""
    return trends.spend_cube(read_star(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in debits per category."""
    return trends.category_growth(read_star(spark, data_dir))


def card_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each card's debits over the trailing 7 and 30 days."""
    return cards.card_rolling_spend(read_star(spark, data_dir))


def card_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly card retention by first-purchase cohort."""
    return cards.card_cohort_retention(read_star(spark, data_dir))


def card_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card from 1 to 5 on recency, frequency and monetary value."""
    return cards.card_rfm_scores(read_star(spark, data_dir))


def merchant_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants by total debits, with cumulative share and ABC tier."""
    return merchants.merchant_pareto(read_star(spark, data_dir))


def merchant_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's categories with their validity periods."""
    return merchants.merchant_category_history(read_star(spark, data_dir))


def unusual_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier charges far above their card's median."""
    return scrutiny.unusual_charges(read_star(spark, data_dir).facts)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary-unit sample of charges to check against the original statements."""
    return scrutiny.audit_sample(read_star(spark, data_dir).facts)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories frequently purchased on the same card in the same month."""
    return baskets.frequent_category_sets(read_star(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards and merchants per month, year and overall from stored sketches."""
    sketches = estimates.monthly_sketches(read_star(spark, data_dir))
    return estimates.active_counts(
        create_scratch_store(spark, "sketches").save("monthly", sketches)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of debit amounts per quarter and category."""
    return estimates.ticket_quantiles(read_star(spark, data_dir))


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent merchants in the incoming lines, with estimated counts."""
    return estimates.frequent_merchants(clean_transactions(read_lines(spark, data_dir)))
