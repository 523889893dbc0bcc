"""Link similar members within groups of any size, without materializing all pairs.

Each group is hash-partitioned into blocks of bounded size, and its first member is replicated to
every block. Within a block, members are compared unless they are already connected. Members
connected to the first member form the group's core and need no further comparison with each other,
so a large cluster of near-duplicates is resolved in one pass. The remaining (outer) members are
then compared with each other and with the core, one pair of blocks (a tile) at a time.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import lengths_to_offsets, runs, sum_lists
from cardmart.llm.batches import SLICE_SIZE
from cardmart.operators.joins import salted_join
from cardmart.sources.scratch import stage

# Takes a batch and returns a function mapping (row index, candidate indices) to a similarity mask.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

TILE_KEY = ("group", "left", "right")


def spanning_edges(
    members: DataFrame, features: DataFrame, matcher: Matcher, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return two edge tables (``a``, ``b``) that span each group's components of similar members.

    The first links each node to the lowest node it is connected to within its block. The second
    links those representatives across the blocks of a group.

    ``members`` has ``group``, ``node`` and the ``size`` that the node takes up in a block.
    ``features`` has one row per ``node``, with the columns that the matcher reads.
    """
    groups = members.groupBy("group").agg(
        F.min("node").alias("first"),
        _block_count(F.col("size"), block_size).alias("blocks"),
        F.count("*").alias("n"),
    )
    groups = stage(groups.filter("n > 1"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(_assign_block(F.col("blocks")))
    block = F.explode(
        F.when(F.col("node") == F.col("first"), all_blocks).otherwise(assigned_block)
    )
    grouped = salted_join(members, groups.drop("n"), ["group"], ["node"], counts=groups)
    block_members = grouped.join(features, "node").withColumn("block", block)
    self_pair_columns = {
        "left": F.col("block"),
        "right": F.col("block"),
        "label": F.col("node"),
    }
    labelled = _label_tiles(block_members.withColumns(self_pair_columns), matcher)

    needs_second_pass = (F.col("blocks") > 1) & (F.col("node") != F.col("first"))
    second_pass_features = {
        name: F.when(needs_second_pass, F.col(name))
        for name in features.drop("node").columns
    }
    labelled = stage(labelled.withColumns(second_pass_features))

    second_pass_members = (
        labelled.filter(needs_second_pass)
        .withColumn("label", F.col("new_label"))
        .drop("new_label")
    )
    if second_pass_members.filter("label != first").isEmpty():
        return _edges_from_labels(labelled), _edges_from_labels(labelled).limit(0)
    return _edges_from_labels(labelled), _edges_from_labels(
        _label_tiles(_build_block_pairs(second_pass_members, block_size), matcher)
    )


def _edges_from_labels(labelled: DataFrame) -> DataFrame:
    return (
        labelled.select("label", "new_label").toDF("a", "b").filter("a != b").distinct()
    )


def _block_count(size: Column, block_size: int) -> Column:
    return F.ceil(F.sum(size) / block_size)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _build_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Reassign members to blocks, outer blocks first, and pair each outer block with every block."""
    is_outer = F.col("label") != F.col("first")
    n_outer_blocks = F.col("outer_blocks")
    block_counts = members.groupBy("group").agg(
        _block_count(F.col("size") * is_outer.cast("int"), block_size).alias(
            "outer_blocks"
        ),
        _block_count(F.col("size") * (~is_outer).cast("int"), block_size).alias(
            "core_blocks"
        ),
    )
    core_block = n_outer_blocks + _assign_block(F.col("core_blocks"))
    n_partners = n_outer_blocks + F.when(is_outer, F.col("core_blocks")).otherwise(0)
    return (
        salted_join(
            members, block_counts.filter(n_outer_blocks > 0), ["group"], ["node"]
        )
        .withColumn(
            "block",
            F.when(is_outer, _assign_block(n_outer_blocks)).otherwise(core_block),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
    )


def _label_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Add ``new_label``: the minimum ``label`` of each row's connected component within its tile."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_on_tile_boundaries(batches):
            yield batch.append_column("new_label", pa.array(_connect(batch, matcher)))

    schema = tiles.withColumn("new_label", F.lit(None).cast("long")).schema
    return (
        tiles.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block")
        .mapInArrow(label_batches, schema)
    )


def _connect(batch: pa.RecordBatch, matcher: Matcher) -> np.ndarray:
    """Merge the components of similar rows within each tile and return the updated labels.

    Each row in the left block is compared with the later, unconnected rows in the right block.
    """
    labels = batch["label"].to_numpy().copy()
    are_similar = matcher(batch)
    block, left, right = (batch[name].to_numpy() for name in ("block", "left", "right"))
    starts, lengths = _find_tile_runs(batch)
    ends = starts + lengths
    left_ends = np.minimum(starts + sum_lists(block == left, lengths), ends - 1)
    right_starts = ends - sum_lists(block == right, lengths)

    for start, left_end, right_start, end in zip(starts, left_ends, right_starts, ends):
        for row in range(start, left_end):
            first_candidate = max(right_start, row + 1)
            candidates = (
                first_candidate
                + (labels[first_candidate:end] != labels[row]).nonzero()[0]
            )
            if len(candidates) and len(
                matches := candidates[are_similar(row, candidates)]
            ):
                labels_to_merge = np.append(labels[matches], labels[row])
                tile_labels = labels[start:end]
                tile_labels[(tile_labels == labels_to_merge[:, None]).any(axis=0)] = (
                    labels_to_merge.min()
                )
    return labels


def _find_tile_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return runs(*(batch[name].to_numpy() for name in TILE_KEY))


def _slice_on_tile_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into slices of bounded size without splitting a tile."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts, _ = _find_tile_runs(batch)
        slice_starts, _ = runs(
            lengths_to_offsets(batch["size"].to_numpy())[starts] // SLICE_SIZE
        )
        boundaries = np.union1d(starts[slice_starts], starts[-1:])
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )
        pending = [batch.slice(boundaries[-1])]
    yield from pending
