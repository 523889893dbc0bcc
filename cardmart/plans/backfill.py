"""Backfill history in batches of one statement month, so an interrupted run loses little work."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import grand_total, total
from cardmart.functions.statement_names import statement_month
from cardmart.model import LINE_KEY, RAW_FIELDS, TOTAL_TYPE
from cardmart.operators.cleaning import clean_transactions
from cardmart.operators.joins import union_by_name
from cardmart.session import run_concurrently
from cardmart.sources.scratch import scratch_scope, create_scratch_store
from cardmart.sources.store import Store

TRANSACTIONS = "transactions"
LEDGER = "ledger"
LEDGER_SCHEMA = f"batch string, files bigint, rows_read bigint, rows_loaded bigint, total {TOTAL_TYPE}"
PENDING = "pending"


def backfill(raw: DataFrame, store: Store, reload: Collection[str] = ()) -> DataFrame:
    """Clean and load batches missing from the ledger or listed in ``reload``; return the ledger.

    A batch is a statement month (``YYYY-MM``), or ``other`` for nonstandard file names. Its rows
    and ledger entry are published together, so the ledger never lists an incomplete batch.
    """
    spark = store.spark
    completed_batches = set(store.parts(LEDGER)) - set(reload)
    pending_df = raw.filter(~statement_month().isin(completed_batches)).select(
        *LINE_KEY, *RAW_FIELDS
    )
    with scratch_scope(spark):
        # Partition by batch first so the history is scanned once instead of once per batch.
        batch_store = create_scratch_store(spark, "batches")
        batch_store.save(PENDING, pending_df, statement_month())
        run_concurrently(
            spark,
            (
                partial(_load_batch, batch_store.read(PENDING, [batch]), batch, store)
                for batch in batch_store.parts(PENDING)
            ),
        )
    return read_ledger(store)


def read_ledger(store: Store) -> DataFrame:
    """Return one row per completed batch: files and rows read, rows loaded and total amount."""
    return store.read_or_empty(LEDGER, LEDGER_SCHEMA)


def _load_batch(raw: DataFrame, batch: str, store: Store) -> None:
    batch_draft = store.replace_part(TRANSACTIONS, batch, clean_transactions(raw))
    input_counts = raw.groupBy("source_file").agg(F.count("*").alias("rows_read"))
    output_metrics = batch_draft.rows.agg(
        F.count("*").alias("rows_loaded"), total().alias("total")
    )
    ledger_entry = union_by_name([input_counts, output_metrics]).agg(
        F.lit(batch).alias("batch"),
        F.count("source_file").alias("files"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_loaded").alias("rows_loaded"),
        grand_total().alias("total"),
    )
    store.publish(batch_draft, store.replace_part(LEDGER, batch, ledger_entry))
