"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.model import (
    DIM_CARD,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_MERCHANT,
    FACT,
    RAW_FIELDS,
    Star,
)
from cardmart.sources.store import Store
from cardmart.sources.warehouse import open_warehouse

WAREHOUSE_TABLES = {
    DIM_DATE: "dw_dates",
    DIM_CARD: "dw_cards",
    DIM_CATEGORY: "dw_categories",
    DIM_MERCHANT: "dw_merchants",
    FACT: "dw_transactions",
}

_RAW_TEXTS = ", ".join(f"{field} string" for field in RAW_FIELDS)
_RAW_LINE = f"line_no bigint, {_RAW_TEXTS}, received_at timestamp_ntz"
SCHEMAS = {
    "statement_lines": f"source_file string, {_RAW_LINE}",
    "reissued_lines": f"source_file string, revision bigint, {_RAW_LINE}",
    "statement_files": "file_name string, received_at timestamp_ntz, content binary",
    **{name: table.schema for table, name in WAREHOUSE_TABLES.items()},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statement lines waiting to be loaded, parsed into fields but not cleaned."""
    return read_table(spark, data_dir, "statement_lines")


def read_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of reissued statements, each with its ``revision``."""
    return read_table(spark, data_dir, "reissued_lines")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder archive: one row per file, with its name and binary content."""
    return read_table(spark, data_dir, "statement_files")


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema published in the folder, falling back to its ``dw_`` tables."""
    store = Store(spark, data_dir)
    if FACT.name in store:
        return open_warehouse(store)
    return Star.of(
        lambda table: read_table(spark, data_dir, WAREHOUSE_TABLES[table]),
        stored_as=WAREHOUSE_TABLES,
    )
