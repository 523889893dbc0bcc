"""Limit the off-heap executor memory used by Python stages.

Each batch is held in Arrow vectors, in the transfer buffer and in the Python worker. Executors
and workers outlive their tasks and their allocators retain freed memory, so without a limit
memory usage grows with every operator in a pipeline.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardmart.session import configured, get_unset_defaults

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at ``BATCH_BYTES`` in this context, unless the session sets a limit."""
    return configured(spark, get_unset_defaults(spark, {BATCH_SETTING: BATCH_BYTES}))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, releasing unused allocator memory at the start of each task."""

    def run(batches: Batches) -> Batches:
        release_memory()
        return transform(batches)

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Return unused pages from the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
