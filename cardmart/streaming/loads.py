"""Streaming ingestion of statement files and raw lines."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import total
from cardmart.model import AMOUNT_TYPE, FACT, LINE_KEY
from cardmart.operators.charges import exclude_known_statements
from cardmart.operators.cleaning import get_accepted_lines, is_accepted
from cardmart.operators.joins import union_by_name
from cardmart.operators.star import with_natural_keys
from cardmart.plans.load import draft_append, prepare_append
from cardmart.plans.quarantine import QUARANTINE, set_aside, triage
from cardmart.session import run_concurrently
from cardmart.sources import statements
from cardmart.sources.journal import add_batch
from cardmart.sources.scratch import lent_to, scratch_scope, stage
from cardmart.sources.store import Draft, Store
from cardmart.sources.warehouse import open_or_empty
from cardmart.streaming.feeds import FILES_PER_BATCH, watch_statements
from cardmart.streaming.sink import Stream

TRANSACTIONS = "transactions"
LEDGER = "taken_files"


def load_statement_files(
    folder: str, store: Store, files_per_batch: int = FILES_PER_BATCH
) -> Stream:
    """Append each new file in the folder to the transactions and quarantine tables.

    Spark's file source tracks only a week of files, so a stored ledger records every processed
    file name. It prevents duplicate loads and is used after each catch-up to backfill files that
    Spark skipped because of an old modification time.
    """
    spark = store.spark

    def read_ledger() -> DataFrame:
        return store.read_or_empty(LEDGER, "source_file string")

    def write_batch(
        splits: DataFrame, file_names: DataFrame | None = None
    ) -> list[Draft]:
        lines = stage(
            triage(
                statements.parse_fields(
                    statements.extract_lines_from_splits(spark, splits)
                )
            )
        )
        lines = exclude_known_statements(lines, read_ledger())
        file_names = (
            lines.select("source_file").distinct() if file_names is None else file_names
        )
        tables = {
            TRANSACTIONS: get_accepted_lines(lines),
            QUARANTINE: set_aside(lines),
            LEDGER: file_names,
        }
        writes = (partial(add_batch, store, table, df) for table, df in tables.items())
        return list(chain(*run_concurrently(spark, writes)))

    def backfill_missed_files() -> None:
        all_files = (
            statements.read_whole_files(spark, folder)
            .select("file_name")
            .toDF("source_file")
        )
        while missed_files := all_files.join(
            read_ledger(), "source_file", "left_anti"
        ).take(files_per_batch):
            is_missed = statements.decoded_file_name().isin(
                [name for (name,) in missed_files]
            )
            splits = statements.read_splits(spark.read, folder, is_missed)
            with scratch_scope(spark):
                store.publish(*write_batch(splits, spark.createDataFrame(missed_files)))

    return Stream(
        watch_statements(spark, folder, files_per_batch),
        store,
        write_batch,
        sweep=backfill_missed_files,
    )


def summarize_loaded_files(store: Store) -> DataFrame:
    """Summarize ``load_statement_files`` per file: row counts by outcome and the total amount."""
    loaded = store.read_or_empty(
        TRANSACTIONS, f"source_file string, amount_brl {AMOUNT_TYPE}"
    )
    quarantined = store.read_or_empty(QUARANTINE, "source_file string, reason string")
    is_malformed = F.col("reason").isin(*statements.DEFECTS)
    return (
        union_by_name([loaded, quarantined])
        .groupBy("source_file")
        .agg(
            F.count_if(is_accepted()).alias("rows_loaded"),
            F.count_if(is_malformed).alias("rows_unreadable"),
            F.count_if(~is_malformed).alias("rows_rejected"),
            total().alias("total"),
        )
    )


def stream_to_warehouse(raw_lines: DataFrame, store: Store) -> Stream:
    """Incrementally load raw lines into a star schema. Assigned surrogate keys never change.

    A statement can span micro-batches, so IDs do not reflect line order and facts retain their
    ``line_no``. Each batch is validated like any other append and logged as one run in the run log.
    """

    def write_batch(batch: DataFrame) -> list[Draft]:
        with lent_to(store.spark, batch) as lines:
            triaged = prepare_append(lines, store)
        return draft_append(triaged, store, "stream", keep=["line_no"])[1]

    return Stream(raw_lines, store, write_batch)


def read_loaded_facts(store: Store) -> DataFrame:
    """Read the facts loaded by ``stream_to_warehouse``, with their line key and natural keys."""
    facts = store.read_or_empty(FACT.name, f"{FACT.schema}, line_no bigint")
    enriched = with_natural_keys(facts, open_or_empty(store))
    return enriched.select(*LINE_KEY, *enriched.drop(*LINE_KEY).columns)
