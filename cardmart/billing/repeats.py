"""Detection of duplicate charges, duplicate statements and monthly subscriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import month_index, month_start
from cardmart.functions.money import cents, from_cents, is_debit, is_foreign, total
from cardmart.functions.rows import struct_array
from cardmart.model import CHARGE_KEY, TOTAL_TYPE, Star
from cardmart.operators.joins import lookup_join
from cardmart.operators.screening import split_candidate_duplicates
from cardmart.operators.spending import card_debits
from cardmart.sources.scratch import stage

SUBSCRIPTION_KEY = ("card_id", "merchant_id", "currency", "price")
MIN_MONTHS = 3


def duplicate_charges(lines: DataFrame) -> DataFrame:
    """Find debits duplicated within a statement and compute the extra amount billed.

    Duplicates can be legitimate, such as two bus fares, so loads keep them for cardholder review.
    Only candidate duplicates are aggregated. ``lines`` is read twice, so stage it first if it is
    expensive to compute.
    """
    key_cols = ["source_file", *CHARGE_KEY]
    candidates, _ = split_candidate_duplicates(lines.filter(is_debit()), key_cols)
    extra_amount = ((F.col("copies") - 1) * F.col("amount_brl")).cast(TOTAL_TYPE)
    return (
        candidates.groupBy(key_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("extra_amount", extra_amount)
    )


def repeated_statements(lines: DataFrame) -> DataFrame:
    """Find statements whose charges exactly duplicate another's, with the double-counted total.

    Re-downloaded files load like any other statement. They have longer names, so the file with the
    shortest name is treated as the original. Statements are compared by row count, total and an
    order-independent checksum.
    """
    fingerprint_cols = ["n", "total", "checksum"]
    statements = stage(
        lines.groupBy("source_file").agg(
            F.count("*").alias("n"),
            total().alias("total"),
            F.sum(F.xxhash64(*CHARGE_KEY).cast("decimal(20,0)")).alias("checksum"),
        )
    )
    shortest_name = F.min(F.struct(F.length("source_file"), "source_file"))[
        "source_file"
    ]
    originals = statements.groupBy(fingerprint_cols).agg(shortest_name.alias("copy_of"))
    return (
        lookup_join(statements, originals, fingerprint_cols)
        .filter(F.col("source_file") != F.col("copy_of"))
        .select("source_file", "copy_of", "n", "total")
    )


def recurring_charges(star: Star, min_months: int = MIN_MONTHS) -> DataFrame:
    """Detect subscriptions as runs of consecutive months with the same card, merchant and price.

    Foreign prices are compared in USD because the BRL amount varies with the exchange rate.
    Installments also recur monthly but are excluded.
    """
    monthly_charges = (
        card_debits(star)
        .filter((F.col("installment_count") == 1) & F.isnotnull("merchant_id"))
        .withColumns(
            {
                "currency": F.when(is_foreign(), "USD").otherwise("BRL"),
                "price": F.when(is_foreign(), F.col("amount_usd")).otherwise(
                    F.col("amount_brl")
                ),
            }
        )
        .groupBy(*SUBSCRIPTION_KEY, month_start("purchase_date").alias("month_start"))
        .agg(F.count("*").alias("n"), F.sum(cents()).alias("cents"))
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_number = F.row_number().over(
        Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("month_start")
    )
    return (
        monthly_charges.withColumn("run", month_index("month_start") - row_number)
        .groupBy(*SUBSCRIPTION_KEY, "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("n").alias("n"),
            from_cents(F.sum("cents")).alias("total"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def subscription_price_changes(subscriptions: DataFrame) -> DataFrame:
    """Detect price changes between adjacent runs returned by ``recurring_charges``.

    If several runs for a card and merchant end or start in the same month, the match is
    ambiguous and no change is reported.
    """
    boundaries = struct_array(
        [
            {"month_start": F.col("first_month"), "starts": F.lit(True)},
            {"month_start": F.add_months("last_month", 1), "starts": F.lit(False)},
        ]
    )
    is_start = F.col("starts")
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    return (
        subscriptions.select(*SUBSCRIPTION_KEY, F.inline(boundaries))
        .groupBy("card_id", "merchant_id", "currency", "month_start")
        .agg(
            F.max(F.when(~is_start, F.col("price"))).alias("old_price"),
            F.max(F.when(is_start, F.col("price"))).alias("new_price"),
            ((F.count_if(is_start) == 1) & (F.count_if(~is_start) == 1)).alias(
                "is_clear"
            ),
        )
        .filter("is_clear")
        .drop("is_clear")
        .withColumn("growth", (new_price - old_price) / old_price.cast("double"))
    )
