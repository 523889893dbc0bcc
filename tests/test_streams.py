"""Streams must produce the same tables regardless of arrival order or restart point."""

import os
from math import ceil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cardmart.audits.validation import validate_load
from cardmart.catalog import sql_definitions
from cardmart.sources.store import Store
from cardmart.sources.tables import read_table
from cardmart.sources.warehouse import read_load_validation, open_warehouse
from cardmart.streaming import loads, totals
from tests.building import (
    csv_file,
    csv_line,
    statement_file_name,
    write_files,
)
from tests.comparing import rows

DEFINITIONS = sql_definitions()


def inject_next_batch_failure(stream, after_publishing):
    """Fail the stream before Spark commits the micro-batch to its checkpoint."""

    def failing_publish(*drafts, **options):
        if after_publishing:
            Store.publish(stream.store, *drafts, **options)
        raise RuntimeError("stopped by the test")

    stream.store.publish = failing_publish
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream.catch_up()


def test_special_character_file_names_load_once_despite_mtime_change(
    spark, tmp_path, store
):
    folder = tmp_path / "br[1]"
    content = csv_file(csv_line())
    recent_file = "Fatura_10:15.csv"
    old_file = "Fatura_old 10:15+.csv"
    stream = loads.load_statement_files(
        write_files(folder, {recent_file: content}), store
    )
    write_files(folder / "year=2023", {statement_file_name(): content})
    stream.catch_up()

    write_files(folder, {old_file: content})
    for file_times in ((0, 0), None):
        os.utime(folder / old_file, file_times)
        loaded_df = loads.summarize_loaded_files(stream.catch_up()).select(
            "source_file", "rows_loaded"
        )
        assert rows(loaded_df) == [(recent_file, 1), (old_file, 1)]
