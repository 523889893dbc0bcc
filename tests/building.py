"""Test data builders. All cardholders, cards, accounts and merchants are fictitious."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardmart.functions.dates import DAY_NAMES, MONTH_NAMES
from cardmart.model import (
    AMOUNT_TYPE,
    DIMENSIONS,
    RATE_TYPE,
    RAW_FIELDS,
    RAW_HEADERS,
    Star,
)
from cardmart.sources.store import Store
from cardmart.sources.tables import SCHEMAS, WAREHOUSE_TABLES, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(12, 2),
    RATE_TYPE: pa.decimal128(8, 4),
}
HEADER = ";".join(RAW_HEADERS.values())


def statement_file_name(month: int = 3, account: int = 1, year: int = 2024) -> str:
    return f"Fatura_{year}-{month:02d}-10_{account:010d}.csv"


def random_word(rng: Random) -> str:
    return "".join(rng.choice("BCDFGLMNPRSTVZ") + rng.choice("AEIOU") for _ in range(5))


def line(**changes) -> dict:
    """Build a default raw statement line, with optional field overrides."""
    return {
        "source_file": statement_file_name(),
        "date_raw": "17/02/2024",
        "holder_raw": "ALEX LIMA",
        "card_raw": "0042",
        "category_raw": "Transporte",
        "merchant_raw": "LOJA AZUL",
        "installment_raw": "Única",
        "usd_raw": "0",
        "rate_raw": "0",
        "brl_raw": "10.00",
        "received_at": datetime(2024, 3, 1),
        **changes,
    }


def add_line_numbers(lines, start: int = 1) -> list[dict]:
    return [
        {"line_no": line_no, **fields} for line_no, fields in enumerate(lines, start)
    ]


def make_raw_lines(
    spark: SparkSession, lines, table: str = "statement_lines"
) -> DataFrame:
    return make_dataframe(spark, SCHEMAS[table], add_line_numbers(lines))


def csv_line(**changes) -> str:
    return ";".join(line(**changes)[field] for field in RAW_FIELDS)


def csv_file(*lines: str) -> bytes:
    return "".join(f"{text}\r\n" for text in (HEADER, *lines)).encode()


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def transaction(amount="10.00", **changes) -> dict:
    """Build a transaction with natural keys. An id in ``changes`` overrides the generated id."""
    return {
        "purchase_date": date(2023, 5, 17),
        "holder": "ALEX LIMA",
        "card_last4": "0042",
        "category": "Transporte",
        "merchant": "LOJA AZUL",
        "amount_brl": Decimal(amount),
        "amount_usd": Decimal(0),
        "fx_rate": Decimal(0),
        "installment_label": "Única",
        "installment_no": 1,
        "installment_count": 1,
        "source_file": statement_file_name(6, year=2023),
        **changes,
    }


def date_attributes(day: date) -> dict:
    return {
        "purchase_date": day,
        "day": day.day,
        "month": day.month,
        "quarter": (day.month + 2) // 3,
        "year": day.year,
        "weekday": day.weekday(),
        "day_name": DAY_NAMES[day.weekday()],
        "month_name": MONTH_NAMES[day.month - 1],
    }


def make_warehouse_tables(transactions) -> dict[str, list[dict]]:
    """Build the five star schema tables, with surrogate keys from 1 in first-seen order."""
    members_by_dimension = {dimension: {} for dimension in DIMENSIONS}
    facts = []
    for txn_id, txn in enumerate(transactions, 1):
        foreign_keys = {}
        for dimension, members in members_by_dimension.items():
            natural_key = tuple(txn[column] for column in dimension.natural_key)
            member = {
                **txn,
                **date_attributes(txn["purchase_date"]),
                dimension.id: len(members) + 1,
            }
            foreign_keys[dimension.id] = members.setdefault(natural_key, member)[
                dimension.id
            ]
        facts.append({"txn_id": txn_id, **foreign_keys, **txn})
    tables = {
        WAREHOUSE_TABLES[table]: list(members.values())
        for table, members in members_by_dimension.items()
    }
    return {**tables, "dw_transactions": facts}


def make_star(spark: SparkSession, transactions) -> Star:
    tables = make_warehouse_tables(transactions)
    return Star(
        *(
            make_dataframe(spark, SCHEMAS[name], tables[name])
            for name in WAREHOUSE_TABLES.values()
        )
    )


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    fields = (column.split(" ") for column in schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_dataframe(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def reopen_store(store: Store) -> Store:
    """Open a new Store on the same root, as a separate application would."""
    return Store(store.spark, store.root)
