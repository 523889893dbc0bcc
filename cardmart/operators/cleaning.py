"""Clean raw statement lines into typed transactions.

Each step adds columns without modifying the raw fields, so that a rejected line can be quarantined
in its original form. No step shuffles, and all of them support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import parse_day_first
from cardmart.functions.money import parse_number
from cardmart.functions.rows import evaluate_once
from cardmart.functions.text import null_if_marker, strip
from cardmart.model import (
    AMOUNT_TYPE,
    CLEAN_FIELDS,
    LINE_KEY,
    MAX_LENGTH,
    NO_CARD,
    NOT_GIVEN,
    RATE_TYPE,
    RAW_FIELDS,
    SINGLE_PAYMENT,
    UNCATEGORIZED,
)
from cardmart.session import built_once

RAW_TO_TEXT_FIELD = {field: field.replace("_raw", "_text") for field in RAW_FIELDS}
TEXT_FIELDS = tuple(RAW_TO_TEXT_FIELD.values())
INVALID_DATE = "date"
SINGLE_PAYMENT_PATTERN = r"\A[úÚ](?i)nica\z"
INSTALLMENT_PATTERN = r"\A\d++/\d++\z"


def trim_text(raw: DataFrame, fields: tuple[str, ...] = RAW_FIELDS) -> DataFrame:
    """Add a trimmed ``_text`` column per raw field, with missing-value markers set to null."""
    return raw.withColumns(_nullify_missing_markers(fields)).select(
        *raw.columns, _trimmed_fields(fields)
    )


def parse_purchase_dates(lines: DataFrame) -> DataFrame:
    """Add ``purchase_date``, which is null unless the text is a valid day/month/year date."""
    return lines.select(
        "*", evaluate_once({"purchase_date": parse_day_first(F.col("date_text"))})
    )


def drop_invalid_dates(lines: DataFrame) -> DataFrame:
    """Keep the lines that have a purchase date."""
    return lines.filter(F.col("purchase_date").isNotNull())


def count_invalid_dates(raw: DataFrame) -> int:
    """Count lines with an invalid date. Reads one column and parses each distinct value once."""
    is_invalid = parse_day_first(strip(F.col("date_raw"))).isNull()
    date_counts = raw.groupBy("date_raw").count()
    return date_counts.agg(F.sum(F.when(is_invalid, F.col("count")))).first()[0] or 0


def clean_cardholders(lines: DataFrame) -> DataFrame:
    """Add ``holder`` and ``card_last4``. Only nulls get defaults; blanks and dashes are kept."""
    return lines.withColumns(
        {
            "holder": F.coalesce("holder_text", F.lit(NOT_GIVEN)),
            "card_last4": F.coalesce("card_text", F.lit(NO_CARD)),
        }
    )


def clean_categories(lines: DataFrame) -> DataFrame:
    """Add ``category``, with a default for blank values."""
    return lines.withColumn(
        "category", _default_if_blank(F.col("category_text"), UNCATEGORIZED)
    )


def clean_merchants(lines: DataFrame) -> DataFrame:
    """Add ``merchant``, with outer quotes stripped and a default for blank values."""
    return lines.withColumn(
        "merchant", _default_if_blank(unquoted_merchant(), NOT_GIVEN)
    )


def normalize_amounts(lines: DataFrame) -> DataFrame:
    """Add the BRL and USD amounts and the exchange rate: 0 if unparseable, null on overflow."""
    return lines.withColumns(_amount_fields())


def split_installments(lines: DataFrame) -> DataFrame:
    """Add the installment label, plus its number and count (null if the label is unparseable)."""
    label = F.coalesce("installment_text", F.lit(SINGLE_PAYMENT))
    return lines.withColumn("installment_label", label).withColumns(
        _installment_numbers()
    )


def validate_lines(raw: DataFrame) -> DataFrame:
    """Add the cleaned fields and a reject ``reason``, null if the line fits the warehouse schema."""
    cleaned = (
        trim_text(raw)
        .transform(parse_purchase_dates)
        .transform(clean_cardholders)
        .transform(clean_categories)
        .transform(clean_merchants)
        .transform(normalize_amounts)
        .transform(split_installments)
    )
    return cleaned.select(*raw.columns, *TEXT_FIELDS, _validation_result())


def is_accepted() -> Column:
    """Return whether a line passed validation."""
    return F.col("reason").isNull()


def get_accepted_lines(validated: DataFrame, *keep: str) -> DataFrame:
    """Return the lines that passed validation, including any extra columns in ``keep``."""
    return validated.filter(is_accepted()).select(*LINE_KEY, *keep, *CLEAN_FIELDS)


def clean_transactions(raw: DataFrame, *keep: str) -> DataFrame:
    """Return one typed row per accepted line. Identical lines are real charges and are all kept."""
    return get_accepted_lines(validate_lines(raw), *keep)


def get_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, each with the first reject reason that applies."""
    return (
        validate_lines(raw)
        .filter(~is_accepted())
        .select(*LINE_KEY, "reason", *RAW_FIELDS)
    )


def is_blank(text: Column) -> Column:
    """Return whether a trimmed field is null, empty or a dash."""
    return F.coalesce(text, F.lit("")).isin("", "-")


def unquoted_merchant() -> Column:
    """Strip outer quotes from the merchant text, preserving any spaces inside them."""
    text = F.col("merchant_text")
    is_quoted = text.startswith('"') | text.endswith('"')
    return F.when(is_quoted, F.btrim(text, F.lit('"'))).otherwise(text)


def _default_if_blank(text: Column, default: str) -> Column:
    return F.when(is_blank(text), default).otherwise(text)


@built_once
def _nullify_missing_markers(fields: tuple[str, ...]) -> dict[str, Column]:
    return {RAW_TO_TEXT_FIELD[field]: null_if_marker(F.col(field)) for field in fields}


@built_once
def _trimmed_fields(fields: tuple[str, ...]) -> Column:
    return evaluate_once(
        {
            RAW_TO_TEXT_FIELD[field]: strip(F.col(RAW_TO_TEXT_FIELD[field]))
            for field in fields
        }
    )


@built_once
def _amount_fields() -> dict[str, Column]:
    return {
        "amount_brl": parse_number(F.col("brl_text"), AMOUNT_TYPE),
        "amount_usd": parse_number(F.col("usd_text"), AMOUNT_TYPE),
        "fx_rate": parse_number(F.col("rate_text"), RATE_TYPE),
    }


@built_once
def _installment_numbers() -> dict[str, Column]:
    label = F.col("installment_label")
    is_single_payment = (label == SINGLE_PAYMENT) | label.rlike(SINGLE_PAYMENT_PATTERN)
    is_installment = label.rlike(INSTALLMENT_PATTERN)
    return {
        name: F.when(is_single_payment, 1).when(
            is_installment, F.substring_index(label, "/", side).try_cast("int")
        )
        for name, side in (("installment_no", 1), ("installment_count", -1))
    }


@built_once
def _validation_result() -> Column:
    fields = {field: F.col(field) for field in CLEAN_FIELDS}
    return evaluate_once({**fields, "reason": _reject_reason()})


def _reject_reason() -> Column:
    def is_too_long(column: str) -> Column:
        limit = MAX_LENGTH[column]
        # Counting code points scans the string, so check the cheaper byte length first.
        return (F.octet_length(column) > limit) & (F.length(column) > limit)

    is_unparsed = F.isnull("installment_no") | F.isnull("installment_count")
    installment_overflow = is_unparsed & F.col("installment_label").rlike(
        INSTALLMENT_PATTERN
    )
    amount_overflow = (
        F.isnull("amount_brl") | F.isnull("amount_usd") | F.isnull("fx_rate")
    )
    return (
        F.when(F.isnull("purchase_date"), INVALID_DATE)
        .when(is_too_long("holder"), "holder")
        .when(is_too_long("card_last4"), "card")
        .when(is_too_long("category"), "category")
        .when(is_too_long("merchant"), "merchant")
        .when(is_too_long("installment_label") | installment_overflow, "installment")
        .when(amount_overflow, "amount")
        .when(is_too_long("source_file"), "source_file")
    )
