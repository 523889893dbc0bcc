"""Helpers for comparing query results with reference SQL and with each other."""

import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from cardmart.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(records) -> list[tuple]:
    def sort_key(value):
        needs_rounding = isinstance(value, (float, Decimal))
        return (
            (0,)
            if value is None
            else (1, round(float(value), 6) if needs_rounding else value)
        )

    return sorted(records, key=lambda row: [sort_key(value) for value in row])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    cursor = connect(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = rows(df)
    expected = sort_rows(cursor.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df`` is collected, this is the final plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9)
    # DuckDB divides decimals in floating point, so it returns some exact amounts as doubles.
    return found == (Decimal(repr(wanted)) if isinstance(wanted, float) else wanted)
