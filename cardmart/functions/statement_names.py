"""Metadata extraction from statement file names.

A regular name is ``Fatura_YYYY-MM-DD_ACCOUNT.csv``, with a valid due date and a ten-digit account.
Other statements, such as re-downloads, load normally but are not assigned an account or month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import YEAR_PATTERN, month_label

PREFIX = "Fatura_"
SUFFIX = ".csv"
STATEMENT_GLOB = f"{PREFIX}*{SUFFIX}"
REGULAR_NAME_PATTERN = rf"\A{PREFIX}{YEAR_PATTERN}-\d\d-\d\d_\d{{10}}\.csv\z"
NO_MONTH = "other"

# The 1-based start position and length of each part of a regular file name.
DUE_MONTH_SPAN = (8, 7)
DUE_DATE_SPAN = (8, 10)
ACCOUNT_SPAN = (19, 10)


def is_statement(file_name: Column) -> Column:
    """Check whether a file name matches the statement pattern used by loads."""
    return file_name.startswith(PREFIX) & file_name.endswith(SUFFIX)


def due_date() -> Column:
    """Extract the due date from ``source_file``, or null if the name is not regular."""
    return F.when(F.col("source_file").rlike(REGULAR_NAME_PATTERN), _parse_due_date())


def statement_month() -> Column:
    """Return the due month as ``YYYY-MM``, or ``other`` if the file name is not regular."""
    return F.coalesce(month_label(due_date()), F.lit(NO_MONTH))


def filter_regular_statements(df: DataFrame) -> DataFrame:
    """Filter to statements with regular file names and add ``account`` and ``due_date``."""
    return df.filter(due_date().isNotNull()).withColumns(
        {
            "account": F.substring("source_file", *ACCOUNT_SPAN),
            "due_date": _parse_due_date(),
        }
    )


def filter_statement_month(df: DataFrame, month: str) -> DataFrame:
    """Apply ``filter_regular_statements`` to one ``YYYY-MM`` due month, with predicate pushdown."""
    return filter_regular_statements(
        df.filter(F.col("source_file").startswith(PREFIX + month))
    )


def due_months(df: DataFrame) -> DataFrame:
    """List candidate ``YYYY-MM`` values for ``filter_statement_month`` without parsing dates."""
    months = df.select(
        F.substring("source_file", *DUE_MONTH_SPAN).alias("month")
    ).distinct()
    return months.filter(F.col("month").rlike(r"\A\d{4}-[01]\d\z"))


def _parse_due_date() -> Column:
    return F.substring("source_file", *DUE_DATE_SPAN).try_cast("date")
