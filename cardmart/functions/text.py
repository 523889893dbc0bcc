"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers used by spreadsheets and data tools.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Portuguese accented uppercase letters and their ASCII equivalents.
ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
UNACCENTED = "AAAAEEIOOOUUC"


def null_if_marker(text: Column) -> Column:
    """Replace text that exactly matches a missing-value marker with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Trimming by a character set is slow and most values have nothing to trim, so a few byte
    comparisons provide a fast path for them.
    """
    starts_visible = text.between("!", "~") | text.between("¡", "ÿ")
    ends_visible = F.substring(text.cast("binary"), -1, 1).between(
        F.lit(b"!"), F.lit(b"~")
    )
    return F.when(starts_visible & ends_visible, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def upper(text: Column) -> Column:
    """Convert to uppercase using full Unicode case mapping, regardless of executor locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_text(text: Column) -> Column:
    """Convert to uppercase and remove Portuguese accents."""
    return F.translate(upper(text), ACCENTED, UNACCENTED)


def words(normalized: Column) -> Column:
    """Tokenize normalized text into sorted, distinct words (``C&A``, ``B2W``) and numbers."""
    short_code_pattern = r"(?<![\p{L}\p{N}])[\p{L}\p{N}]{1,3}(?![\p{L}\p{N}\p{M}&])"
    pattern = short_code_pattern + r"|\p{L}[\p{L}\p{M}&]*|\p{N}+"
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(normalized, F.lit(pattern), 0))
    )
