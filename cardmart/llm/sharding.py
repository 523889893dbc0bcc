"""Split a corpus into shards while minimising the size of the largest shard.

Spark computes group boundaries from a running sum of row sizes. A binary search then finds the
minimum capacity at which greedy packing fits in the requested number of shards, reading only the
boundaries near each candidate split point. All row-level work uses built-in Spark expressions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.batches import text_or_empty
from cardmart.operators.running import running_sum, with_running_measures
from cardmart.sources.scratch import stage

# Range of cumulative size covered by one page, which also caps the group ends read at a time.
PAGE_SIZE = 1 << 19


def assign_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    n_shards: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, both zero-based and consecutive.

    Shards are contiguous in ``group`` order and never split a group. Subject to that, the largest
    shard is as small as possible and the shards are as balanced as the groups allow.
    Slots within a group are assigned by ``order``; groups may be of any size.

    A size that is null or below 1 counts as 1, and null group keys form one group. Duplicate rows
    get separate slots. With few groups the trailing shards stay empty, and empty input yields
    empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sized_df = rows.select(
        F.struct("*").alias("row"),
        group.alias("group"),
        F.greatest(size, F.lit(1)).alias("size"),
    )
    cumulative_df = with_running_measures(
        stage(sized_df),
        [],
        ["group", *(F.col("row")[name] for name in order)],
        end=running_sum("size"),
        position=running_sum(F.lit(1)),
    )
    cumulative_df = stage(cumulative_df)
    boundaries = _GroupBoundaries(cumulative_df)
    split_points = _balanced_split_points(
        boundaries, n_shards, _min_shard_capacity(boundaries, n_shards)
    )

    shard = (
        F.size(F.filter(F.lit(split_points), lambda split: split < F.col("end"))) - 1
    )
    slot = (
        F.col("position")
        - 1
        - F.lit([boundaries.rows_before(split) for split in split_points])[shard]
    )
    sharded_row = F.col("row").withField("shard", shard).withField("slot", slot)
    return cumulative_df.select(sharded_row.alias("row")).select("row.*")


def text_size() -> Column:
    """Return the text's UTF-8 byte length plus one for the separator. Null counts as empty."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def text_digest() -> Column:
    """Return the text's SHA-256 digest, with null as empty. Sorting by it randomises the order."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def write_shards(documents: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write a new Parquet table partitioned by shard, keeping duplicate texts together."""
    sharded_df = assign_shards(
        documents, text_size(), text_digest(), n_shards, ["doc_id"]
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


class _GroupBoundaries:
    """Candidate split points as cumulative size offsets, loaded one page at a time."""

    def __init__(self, cumulative_df: DataFrame):
        groups_df = cumulative_df.groupBy("group").agg(
            F.min(F.col("end") - F.col("size")).alias("start"),
            F.max("end").alias("end"),
            (F.min("position") - 1).alias("rows_before"),
            F.max("position").alias("rows_through"),
        )
        # Sort so that Parquet statistics can prune each page read to one row group.
        self._groups = stage(groups_df.drop("group").orderBy("end"))
        self.total, self.largest_group = self._groups.agg(
            F.coalesce(F.max("end"), F.lit(0)),
            F.coalesce(F.max(F.col("end") - F.col("start")), F.lit(0)),
        ).first()
        self._pages: dict[int, list[int]] = {}
        self._rows_before = {0: 0}

    def at_most(self, size: int) -> int:
        if not 0 < size < self.total:
            return max(0, min(size, self.total))
        page = self._page(size)
        return page[bisect_right(page, size) - 1]

    def at_least(self, size: int) -> int:
        if not 0 < size < self.total:
            return max(0, min(size, self.total))
        page = self._page(size)
        return page[bisect_left(page, size)]

    def rows_before(self, split: int) -> int:
        return self._rows_before[split]

    def _page(self, size: int) -> list[int]:
        page_start = size - size % PAGE_SIZE
        if page_start not in self._pages:
            overlaps = (F.col("end") >= page_start) & (
                F.col("start") < page_start + PAGE_SIZE
            )
            row_counts = {}
            for start, end, rows_before, rows_through in self._groups.filter(
                overlaps
            ).collect():
                row_counts[start], row_counts[end] = rows_before, rows_through
            self._pages[page_start] = sorted(row_counts)
            self._rows_before |= row_counts
        return self._pages[page_start]


def _min_shard_capacity(boundaries: _GroupBoundaries, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.at_most(offset + capacity)
        return offset == boundaries.total

    avg_size = -(-boundaries.total // n_shards)
    capacities = range(
        max(avg_size, boundaries.largest_group), avg_size + boundaries.largest_group + 1
    )
    return capacities[bisect_left(capacities, True, key=is_feasible)]


def _balanced_split_points(
    boundaries: _GroupBoundaries, n_shards: int, capacity: int
) -> list[int]:
    """Return each non-empty shard's start. Greedy packing alone would underfill the last shards."""
    min_starts = [boundaries.total]
    for _ in range(n_shards - 1):
        min_starts.append(boundaries.at_least(min_starts[-1] - capacity))

    split_points = [0]
    for remaining_shards in range(n_shards - 1, 0, -1):
        start = split_points[-1]
        target = start + (boundaries.total - start) // (remaining_shards + 1)
        below = boundaries.at_most(target)
        above = boundaries.at_least(target)
        nearest = below if target - below <= above - target else above
        lower_bound = max(min_starts[remaining_shards], boundaries.at_least(start + 1))
        split = min(max(nearest, lower_bound), boundaries.at_most(start + capacity))
        if split == boundaries.total:
            break
        split_points.append(split)
    return split_points
