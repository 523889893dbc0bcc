"""Compressed block encoding for shuffling many rows of small integers through Spark.

Each Spark row adds about 30 bytes and a microsecond of overhead per shuffle, which is too much for
one row per token. A block holds all rows from one input slice that go to the same partition.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from cardmart.llm.arrays import runs

BLOCK_SCHEMA = "part int, block binary"


def pack(columns: np.ndarray) -> bytes:
    """Byte-shuffle int64 columns (group bytes by significance) and compress them with zstd."""
    shuffled = (
        np.ascontiguousarray(columns, "<i8")[:, :, None]
        .view(np.uint8)
        .transpose(0, 2, 1)
    )
    return zstandard.compress(np.ascontiguousarray(shuffled), 1)


def unpack(block: pa.Scalar, n_columns: int) -> np.ndarray:
    """Decompress a block into an array of shape ``(n_columns, n_rows)``."""
    shuffled = np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
    planes = shuffled.reshape(n_columns, 8, -1)
    return np.stack([planes[:, byte] for byte in range(8)], axis=2).view("<i8")[:, :, 0]


def unpack_all(blocks: pa.ChunkedArray, n_columns: int) -> np.ndarray:
    empty = np.zeros((n_columns, 0), np.int64)
    return np.hstack(
        [empty, *(unpack(block, n_columns) for block in blocks.drop_null())]
    )


def partition_into_blocks(
    partition_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack rows into one block per partition, preserving their order within each block."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts, lengths = runs(partition_ids[order])
    sorted_columns = np.stack([column[order] for column in columns])
    blocks = [
        pack(sorted_columns[:, start : start + length])
        for start, length in zip(starts, lengths)
    ]
    block_partition_ids = partition_ids[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"part": block_partition_ids, "block": pa.array(blocks, pa.binary())}
    )


def group_by_partition(df: DataFrame, n_partitions: int) -> GroupedData:
    """Group by ``part`` with one task per group, avoiding hash partitioning collisions."""
    return df.repartitionById(n_partitions, "part").groupBy("part")
