"""Validation metrics recorded after every load: row counts and control totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.audits.constraints import breaks_column_rules
from cardmart.functions.money import cents, from_cents, is_credit, is_debit, total
from cardmart.functions.rows import struct_array
from cardmart.model import DIMENSIONS, FACT, TABLES, TOTAL_TYPE, Star, Table
from cardmart.operators.joins import union_by_name

TOTAL_ITEMS = ("net", "debits", "credits")


def row_counts(star: Star, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Count the rows in each of the given tables."""
    return union_by_name(
        star[table].agg(
            F.lit(star.name_of(table)).alias("table_name"), F.count("*").alias("n")
        )
        for table in tables
    )


def totals(facts: DataFrame) -> DataFrame:
    """Count and sum all transactions (``net``), debits and credits, defaulting to 0 when empty."""
    return facts.agg(*_measures()).select(F.inline(struct_array(_total_rows())))


def rows_per_file(facts: DataFrame) -> DataFrame:
    """Count the transactions from each statement."""
    return facts.groupBy("source_file").agg(F.count("*").alias("n"))


def metrics_per_file(facts: DataFrame) -> DataFrame:
    """Compute per-file validation metrics and column rule violation counts in a single pass."""
    n_invalid = F.count_if(breaks_column_rules(FACT)).alias("n_broken")
    return facts.groupBy("source_file").agg(*_measures(), n_invalid)


def validate_load(star: Star, file_metrics: DataFrame | None = None) -> DataFrame:
    """Return validation metrics in one DataFrame, with sections ``table``, ``total`` and ``file``.

    Pass the stored ``metrics_per_file`` as ``file_metrics`` to avoid rescanning the fact table.
    """
    if file_metrics is None:
        overall = star.facts.agg(*_measures())
        file_counts = rows_per_file(star.facts)
    else:
        sums = (
            F.zeroifnull(F.sum(name)).alias(name) for name in file_metrics.columns[1:]
        )
        overall = file_metrics.agg(*sums)
        file_counts = file_metrics.select("source_file", "net_n")
    fact_count = {
        "item": F.lit(star.name_of(FACT)),
        "n": F.col("net_n"),
        "amount": F.lit(None),
    }
    fact_metrics = [{"section": F.lit("total"), **row} for row in _total_rows()]
    fact_metrics.append({"section": F.lit("table"), **fact_count})
    return union_by_name(
        [
            overall.select(F.inline(struct_array(fact_metrics))),
            row_counts(star, DIMENSIONS)
            .toDF("item", "n")
            .withColumn("section", F.lit("table")),
            file_counts.toDF("item", "n").withColumn("section", F.lit("file")),
        ]
    )


def sum_validation_metrics(*validations: DataFrame) -> DataFrame:
    """Sum several ``validate_load`` results by section and item."""
    return (
        union_by_name(validations)
        .groupBy("section", "item")
        .agg(F.sum("n").alias("n"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    )


def compare_sizes(before: Star, after: Star) -> DataFrame:
    """Return each table's pre- and post-load row counts and max id, plus the fact table's total."""
    post_load_stats = union_by_name(
        after[table].agg(
            F.lit(before.name_of(table)).alias("table_name"),
            F.count("*").alias("rows_after"),
            F.max(table.id).alias("max_id"),
            (total() if table is FACT else F.lit(None).cast(TOTAL_TYPE)).alias("total"),
        )
        for table in TABLES
    )
    return (
        row_counts(before)
        .withColumnRenamed("n", "rows_before")
        .join(post_load_stats, "table_name")
    )


def _measures() -> list[Column]:
    measures = []
    for item, condition in zip(TOTAL_ITEMS, (F.lit(True), is_debit(), is_credit())):
        measures.append(F.count_if(condition).alias(f"{item}_n"))
        measures.append(F.sum(F.when(condition, cents())).alias(f"{item}_cents"))
    return measures


def _total_rows() -> list[dict[str, Column]]:
    return [
        {
            "item": F.lit(item),
            "n": F.col(f"{item}_n"),
            "amount": from_cents(f"{item}_cents"),
        }
        for item in TOTAL_ITEMS
    ]
