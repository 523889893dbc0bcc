"""Rules that drop or merge statement lines. By default a full load applies none of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import grand_total, is_credit, is_foreign, total
from cardmart.functions.text import upper
from cardmart.model import CHARGE_KEY, LINE_KEY
from cardmart.operators.joins import fits_broadcast, salted_join
from cardmart.operators.running import add_row_numbers
from cardmart.operators.screening import prefilter_by_key, split_candidate_duplicates
from cardmart.sources.scratch import stage


def exclude_known_statements(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the lines whose ``source_file`` is not in ``existing``.

    Overlapping file names are computed first. They are usually few enough to broadcast, which
    avoids shuffling the lines regardless of history size. Otherwise, such as when a large load is
    rerun, the lines are prefiltered so that only potentially new ones are shuffled.
    """
    incoming_files = stage(lines.select("source_file").distinct())
    loaded_files = stage(
        existing.select("source_file")
        .distinct()
        .join(incoming_files, "source_file", "left_semi")
    )
    if not fits_broadcast(loaded_files):
        new_files = incoming_files.join(loaded_files, "source_file", "left_anti")
        lines = prefilter_by_key(lines, new_files, ["source_file"])
    return lines.join(loaded_files, "source_file", "left_anti")


def dedup_across_statements(lines: DataFrame) -> DataFrame:
    """Keep each charge only in the first statement that contains it.

    Identical lines within that statement are separate purchases and are all kept. Only candidate
    duplicates are shuffled. The input is scanned several times, so stage it first if it is
    expensive to compute.
    """
    candidates, unique_lines = split_candidate_duplicates(lines, CHARGE_KEY)
    candidates = stage(candidates)
    first_file_if_multiple = F.nullif(F.min("source_file"), F.max("source_file"))
    duplicate_keys = stage(
        candidates.groupBy(*CHARGE_KEY)
        .agg(F.count("*").alias("n"), first_file_if_multiple.alias("first_file"))
        .filter(F.col("n") > 1)
    )
    cross_file_keys = duplicate_keys.dropna(subset="first_file").drop("n")
    joined = salted_join(
        candidates, cross_file_keys, CHARGE_KEY, LINE_KEY, "left", counts=duplicate_keys
    )
    in_first_file = F.isnull("first_file") | (
        F.col("source_file") == F.col("first_file")
    )
    return unique_lines.unionByName(joined.filter(in_first_file).select(lines.columns))


def merge_foreign_tax_lines(lines: DataFrame) -> DataFrame:
    """Merge each foreign purchase's dollar lines and related tax lines into one row.

    Lines are grouped by statement, date, card and merchant. Aggregating the group, rather than
    pairing its lines, avoids double counting when there are several lines of both types.
    USD amounts are unsigned on the statement and take the sign of the BRL amount.

    Only lines that may match a dollar line are grouped. The input is scanned twice, so stage it
    first if it is expensive to compute.
    """
    purchase_keys = ["source_file", "purchase_date", "holder", "card_last4", "merchant"]
    signed_usd = F.when(is_credit(), -F.col("amount_usd")).otherwise(
        F.col("amount_usd")
    )
    return (
        prefilter_by_key(lines, lines.filter(is_foreign()), purchase_keys)
        .groupBy(purchase_keys)
        .agg(
            F.count_if(is_foreign()).alias("usd_lines"),
            F.count_if(~is_foreign()).alias("tax_lines"),
            total(signed_usd, where=is_foreign()).alias("usd"),
            total(where=is_foreign()).alias("principal"),
            total(where=~is_foreign()).alias("tax"),
            total().alias("total"),
        )
        .filter(F.col("usd_lines") > 0)
    )


def uppercase_merchants(lines: DataFrame) -> DataFrame:
    """Uppercase merchant names to merge spellings that differ only in case."""
    return lines.withColumn("merchant", upper(F.col("merchant")))


def uppercase_merchant_dimension(lines: DataFrame) -> DataFrame:
    """Build the uppercased merchant dimension with spelling counts, line counts and totals."""
    spellings = lines.groupBy("merchant").agg(
        F.count("*").alias("n"), total().alias("total")
    )
    merchants = (
        uppercase_merchants(spellings)
        .groupBy("merchant")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("n").alias("n"),
            grand_total().alias("total"),
        )
    )
    return add_row_numbers(merchants, ["merchant"], "merchant_id")
