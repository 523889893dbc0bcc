"""Entry points that run the matching jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.matching import brands, households, similar_cards, spellings
from cardmart.operators.cleaning import clean_transactions
from cardmart.sources.tables import read_lines, read_star


def merchant_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant names at edit distance 1, ignoring case, accents, prefixes and numbers."""
    return spellings.find_merchant_name_matches(read_star(spark, data_dir).merchants)


def merchant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each merchant's spelling variants, with a display name and total debits."""
    return spellings.merchant_groups(read_star(spark, data_dir))


def resolve_merchant_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group descriptor variants, marketplace sellers and branches by business."""
    return brands.resolve_merchant_brands(read_star(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households by shared cardholders."""
    return households.linked_accounts(clean_transactions(read_lines(spark, data_dir)))


def approx_similar_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cards used at the same small merchants."""
    return similar_cards.find_similar_cards(read_star(spark, data_dir).facts)
