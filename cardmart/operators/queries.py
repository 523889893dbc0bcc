"""Cleaning and star schema queries over the ``statement_lines`` of a data directory.

The first queries each apply a single cleaning step to every line, to help debug unexpected values.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from cardmart.functions.rows import add_codegen_barrier
from cardmart.model import (
    AMOUNT_FIELDS,
    DIM_CARD,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_MERCHANT,
    DIMENSION_IDS,
    INSTALLMENT_FIELDS,
    LINE_KEY,
    RAW_FIELDS,
)
from cardmart.operators import charges, cleaning, star
from cardmart.operators.running import add_row_numbers
from cardmart.sources.scratch import stage
from cardmart.sources.tables import read_lines, read_star

log = logging.getLogger(__name__)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace and remove missing-value markers from each line's nine fields."""
    return _read_trimmed_lines(spark, data_dir, *RAW_FIELDS).select(
        *LINE_KEY, *cleaning.TEXT_FIELDS
    )


def parse_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed purchase date."""
    lines = cleaning.parse_purchase_dates(
        _read_trimmed_lines(spark, data_dir, "date_raw")
    )
    return lines.select(*LINE_KEY, "date_raw", "purchase_date")


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines without a valid date and log how many were dropped."""
    _log_invalid_dates(spark, data_dir)
    return cleaning.drop_invalid_dates(parse_purchase_dates(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day, month, quarter, year and weekday for each line with a valid date."""
    valid_df = cleaning.drop_invalid_dates(parse_purchase_dates(spark, data_dir))
    return star.calendar_parts(valid_df.drop("date_raw"))


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Portuguese day and month names for each line with a valid date."""
    lines = star.calendar_names(calendar_parts(spark, data_dir))
    return lines.select(*LINE_KEY, "purchase_date", "day_name", "month_name")


def clean_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's cardholder and last four card digits, with defaults applied."""
    lines = cleaning.clean_cardholders(
        _read_trimmed_lines(spark, data_dir, "holder_raw", "card_raw")
    )
    return lines.select(*LINE_KEY, "holder", "card_last4")


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and cleaned category."""
    lines = cleaning.clean_categories(
        _read_trimmed_lines(spark, data_dir, "category_raw")
    )
    return lines.select(*LINE_KEY, "category_raw", "category")


def clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and cleaned merchant."""
    lines = cleaning.clean_merchants(
        _read_trimmed_lines(spark, data_dir, "merchant_raw")
    )
    return lines.select(*LINE_KEY, "merchant_raw", "merchant")


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's BRL amount, USD amount and rate as decimals (null on overflow)."""
    lines = _read_trimmed_lines(spark, data_dir, "brl_raw", "usd_raw", "rate_raw")
    return cleaning.normalize_amounts(lines).select(*LINE_KEY, *AMOUNT_FIELDS)


def split_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's installment label, number and count."""
    lines = _read_trimmed_lines(spark, data_dir, "installment_raw")
    return cleaning.split_installments(lines).select(*LINE_KEY, *INSTALLMENT_FIELDS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted lines with typed columns, logging how many were dropped for invalid dates."""
    _log_invalid_dates(spark, data_dir)
    return _read_cleaned_lines(spark, data_dir)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``txn_id`` a full load assigns to each line, to trace facts to statements."""
    return add_row_numbers(
        stage(_read_cleaned_lines(spark, data_dir).select(*LINE_KEY)),
        LINE_KEY,
        "txn_id",
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of observed purchase dates, with calendar fields and Portuguese names."""
    return star.build_dimension(_read_cleaned_lines(spark, data_dir), DIM_DATE)


def build_dim_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card dimension: one row per holder and last four digits, with sequential ids."""
    return star.build_dimension(_read_cleaned_lines(spark, data_dir), DIM_CARD)


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension: one row per category, with sequential ids."""
    return star.build_dimension(_read_cleaned_lines(spark, data_dir), DIM_CATEGORY)


def build_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension: one row per distinct spelling, with sequential ids."""
    return star.build_dimension(_read_cleaned_lines(spark, data_dir), DIM_MERCHANT)


def build_fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: cleaned lines with a ``txn_id`` and ids in place of natural keys."""
    lines = star.assign_txn_ids(
        read_lines(spark, data_dir), cleaning.clean_transactions
    )
    return star.build_star(lines).facts


def drop_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose natural keys all match existing dimension members, with their ids."""
    keyed_df = star.resolve_keys(
        stage(_read_cleaned_lines(spark, data_dir)), read_star(spark, data_dir)
    )
    return star.drop_unresolved(keyed_df).select(
        *LINE_KEY, *DIMENSION_IDS, *AMOUNT_FIELDS
    )


def dedup_across_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned lines by dropping charges that appear in an earlier statement."""
    return charges.dedup_across_statements(stage(_read_cleaned_lines(spark, data_dir)))


def merge_foreign_tax_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foreign purchase with its USD amount, principal and tax."""
    return charges.merge_foreign_tax_lines(stage(_read_cleaned_lines(spark, data_dir)))


def uppercase_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uppercased merchant dimension, with the number of spellings merged per name."""
    return charges.uppercase_merchant_dimension(_read_cleaned_lines(spark, data_dir))


def _read_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_lines(spark, data_dir))


def _read_trimmed_lines(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    lines = read_lines(spark, data_dir).select(*LINE_KEY, *fields)
    return add_codegen_barrier(cleaning.trim_text(lines, fields))


def _log_invalid_dates(spark: SparkSession, data_dir: str) -> None:
    invalid_count = cleaning.count_invalid_dates(read_lines(spark, data_dir))
    level = logging.WARNING if invalid_count else logging.INFO
    log.log(level, "Dropping %d lines with an invalid purchase date", invalid_count)
