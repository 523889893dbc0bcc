"""Helpers for running vectorised functions over text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.llm.memory import map_batches

SLICE_SIZE = 1 << 20

BatchFunction = Callable[..., Sequence[np.ndarray | pa.Array]]


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias("text")


def document_key(*extra_cols: str) -> Column:
    """Build a null-safe join ``key`` from ``doc_id`` and a hash of ``text`` and ``extra_cols``."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty(), *extra_cols).alias("digest")
    ).alias("key")


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE, row_cost: int = 16
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes or elements in the first column.

    Each row adds ``row_cost`` overhead. Rows are never split, so a slice can overshoot by one row.
    """
    for batch in batches:
        first_col = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(first_col.type)
            else pc.binary_length
        )
        costs = length_fn(first_col).fill_null(0).to_numpy().astype(np.int64) + row_cost
        starts = np.unique((np.cumsum(costs) - costs) // size, return_index=True)[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def make_batch_builder(schema: str) -> Callable[..., pa.RecordBatch]:
    """Return a function that tasks call to build a batch with this Spark schema from columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(*columns) -> pa.RecordBatch:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
    drop: Sequence[str] = (),
    **slice_options: int,
) -> DataFrame:
    """Append the computed columns in ``schema``, replacing existing columns with the same names.

    Each task calls ``make_batch_fn`` once. The returned function takes one Arrow array per entry
    in ``inputs`` and returns one array per new column. Spark cannot prune columns through
    Python, so list those that are no longer needed in ``drop``.
    """
    added_schema = StructType.fromDDL(schema)
    build_batch = make_batch_builder(schema)
    passthrough_schema = df.drop(*drop, *added_schema.names).schema
    output_names = passthrough_schema.names + added_schema.names
    n_inputs = len(inputs)
    input_names = [expr if isinstance(expr, str) else None for expr in inputs]
    input_names += [
        name for name in passthrough_schema.names if name not in input_names
    ]
    passthrough_idx = [input_names.index(name) for name in passthrough_schema.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = make_batch_fn()
        for batch in slice_batches(batches, **slice_options):
            computed = build_batch(*batch_fn(*batch.columns[:n_inputs]))
            yield pa.record_batch(
                batch.select(passthrough_idx).columns + computed.columns,
                names=output_names,
            )

    exprs = [
        inputs[i] if name is None else column(name)
        for i, name in enumerate(input_names)
    ]
    projected = df.select([expr.alias(f"_{i}") for i, expr in enumerate(exprs)])
    return map_batches(
        projected,
        append_columns,
        StructType(passthrough_schema.fields + added_schema.fields),
    )
