"""Base views of the fact table used by most analyses.

Dimensions are inner-joined by id, so transactions with a null or unknown id are excluded. The joins
have no broadcast hints: Spark broadcasts a dimension if its files are small, else shuffles it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import is_debit
from cardmart.model import UNCATEGORIZED, Star


def debits(star: Star) -> DataFrame:
    """Return transactions with a positive amount."""
    return star.facts.filter(is_debit())


def dated_debits(star: Star) -> DataFrame:
    """Return debits joined to the date dimension."""
    return debits(star).join(star.dates, "date_id")


def card_debits(star: Star) -> DataFrame:
    """Return dated debits with a non-null ``card_id``, even if it is not in the card dimension."""
    return dated_debits(star).filter(F.col("card_id").isNotNull())


def assigned_categories(star: Star) -> DataFrame:
    """Return all categories except the ``UNCATEGORIZED`` placeholder."""
    return star.categories.filter(F.col("category") != UNCATEGORIZED)
