"""Data quality checks on incoming statements: schema drift and defaulted or unparsable values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import is_number
from cardmart.functions.rows import evaluate_once, struct_array
from cardmart.functions.statement_names import is_statement
from cardmart.model import RAW_FIELDS
from cardmart.operators.cleaning import (
    validate_lines,
    is_accepted,
    is_blank,
    unquoted_merchant,
)
from cardmart.sources.statements import header_layout, non_empty_lines


def file_headers(files: DataFrame) -> DataFrame:
    """Classify each file (``file_name``, ``content``) by whether it loads and by header layout.

    ``status`` is the first match among ``ignored``, ``empty``, ``bad_encoding``,
    ``missing_columns``, ``extra_columns``, ``reordered`` and ``standard``.
    """
    lines = F.when(is_statement(F.col("file_name")), non_empty_lines(F.col("content")))
    headers = files.select("file_name", evaluate_once({"lines": lines})).select(
        "file_name",
        F.array_size("lines").alias("n_lines"),
        evaluate_once({"layout": header_layout(F.col("lines"))}),
    )

    n_lines = F.col("n_lines")
    positions = F.col("layout.positions")
    n_missing = len(RAW_FIELDS) - F.array_size(F.array_remove(positions, -1))
    status = (
        F.when(n_lines.isNull(), "ignored")
        .when(n_lines == 0, "empty")
        .when(positions.isNull(), "bad_encoding")
        .when(n_missing > 0, "missing_columns")
        .when(F.col("layout.width") > len(RAW_FIELDS), "extra_columns")
        .when(positions != F.sort_array(positions), "reordered")
        .otherwise("standard")
    )
    data_lines = F.when(n_lines == 0, 0).otherwise(n_lines - 1).cast("bigint")
    return headers.select(
        "file_name",
        status.alias("status"),
        n_missing.alias("n_missing"),
        data_lines.alias("data_lines"),
    )


def cleaning_rule_counts(raw_lines: DataFrame) -> DataFrame:
    """Count accepted lines with a defaulted or unparsable value, and the files affected, per rule.

    These rules never reject a line, so without the counts an amount such as ``1.234,56`` would be
    silently coerced to zero.
    """
    rules = {
        "holder_default": F.isnull("holder_text"),
        "card_default": F.isnull("card_text"),
        "category_default": is_blank(F.col("category_text")),
        "merchant_default": is_blank(unquoted_merchant()),
        "installment_default": F.isnull("installment_text"),
        "installment_unknown": F.isnull("installment_no"),
        "brl_unparsable": _is_unparsable(F.col("brl_text")),
        "usd_unparsable": _is_unparsable(F.col("usd_text")),
        "rate_unparsable": _is_unparsable(F.col("rate_text")),
    }
    file_counts = (
        validate_lines(raw_lines)
        .filter(is_accepted())
        .groupBy("source_file")
        .agg(
            F.count("*").alias("accepted"),
            *(F.count_if(condition).alias(rule) for rule, condition in rules.items()),
        )
    )
    rule_counts = struct_array(
        {
            "rule": F.lit(rule),
            "n": F.zeroifnull(F.sum(rule)),
            "files": F.count_if(F.col(rule) > 0),
            "share": F.zeroifnull(F.sum(rule) / F.sum("accepted")),
        }
        for rule in rules
    )
    return file_counts.agg(rule_counts.alias("counts")).select(F.inline("counts"))


def _is_unparsable(text: Column) -> Column:
    return ~is_blank(text) & ~is_number(text)
