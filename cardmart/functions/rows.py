"""Helpers for aggregating and generating rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the group's value with the highest weight, breaking ties by the lowest value."""
    return F.min(F.struct(-F.col(weight_col), value_col))[value_col]


def struct_array(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array with one struct per mapping of named columns, for use with ``inline``."""
    return F.array(
        *(
            F.struct(*(column.alias(name) for name, column in row.items()))
            for row in rows
        )
    )


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Return a generator for ``select`` that evaluates each named column exactly once per row.

    Predicate pushdown copies a projection's expressions into downstream filters. Spark does not
    do this through a generator, so a single-row generator prevents repeated evaluation.
    """
    return F.inline(struct_array([columns]))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Make codegen start a new Java method for downstream operators, leaving the data unchanged.

    Spark otherwise fuses operators into one method, and the JVM skips JIT compilation above 8,000
    bytes, running several times slower. A new method starts where an operator uses all its inputs.
    """
    return df.select(evaluate_once({name: F.col(name) for name in df.columns}))
