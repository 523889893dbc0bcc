"""Row numbers and running totals over groups of any size.

A window function sorts each group in a single task. This module instead range-partitions the rows
into roughly equal ranges, processes each independently, and adjusts the results with subtotals from
the other ranges. Spark picks range boundaries by sampling, so the partitioned rows are staged
before anything depends on those boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.session import get_shuffle_partitions
from cardmart.sources.scratch import stage

# Number of low bits monotonically_increasing_id uses for the row offset within a partition.
POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a row number column starting at ``after`` + 1. ``order`` must have no ties."""
    return number_sorted_rows(range_partition_and_sort(df, order), output_col, after)


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows globally by range-partitioning and then sorting within each partition."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def number_sorted_rows(
    df: DataFrame, output_col: str, after: int = 0, condition: Column | None = None
) -> DataFrame:
    """Stage and number rows sorted by ``range_partition_and_sort`` and not shuffled since.

    Rows that fail ``condition`` get null and leave no gap in the numbering.
    """
    # This counter increments per evaluation, not per row.
    position = F.monotonically_increasing_id()
    staged_df = stage(
        df.withColumn(
            "_position", position if condition is None else F.when(condition, position)
        )
    )
    partition_id = F.shiftright("_position", POSITION_BITS).cast("int")
    row_offset = F.col("_position").bitwiseAND(2**POSITION_BITS - 1)

    # Collects one row per shuffle partition, regardless of input size.
    partition_sizes = dict(
        staged_df.dropna(subset="_position").groupBy(partition_id).count().collect()
    )
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    start_numbers = F.lit(list(accumulate(preceding_sizes, initial=after + 1)))
    return staged_df.select(
        (start_numbers[partition_id] + row_offset).alias(output_col), *df.columns
    )


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results over two ranges of rows can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    over_whole_group: bool = False


def running_sum(value: Column | str) -> Measure:
    """Define a cumulative sum up to and including the current row."""
    return Measure(value, F.sum, _null_safe_add)


def running_max(value: Column | str) -> Measure:
    """Define a cumulative maximum up to and including the current row, ignoring nulls."""
    return Measure(value, F.max, F.greatest)


def group_sum(value: Column | str) -> Measure:
    """Define a sum over the current row's entire group."""
    return Measure(value, F.sum, _null_safe_add, over_whole_group=True)


def with_running_measures(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **measures: Measure
) -> DataFrame:
    """Add the measures, computed per ``by`` group (if any). ``order`` must have no ties."""
    partitioned_df = df.repartitionByRange(*by, *order)
    partitioned_df = stage(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_all": F.lit(True)}
        )
    )
    group_cols = list(by) or ["_all"]

    num_partitions = get_shuffle_partitions(df.sparkSession)
    local_window = Window.partitionBy("_range", *group_cols).orderBy(*order)
    local_aggs = {}
    for name, measure in measures.items():
        frame_end = (
            Window.unboundedFollowing if measure.over_whole_group else Window.currentRow
        )
        frame = local_window.rowsBetween(Window.unboundedPreceding, frame_end)
        local_aggs[name] = measure.aggregate(measure.value).over(frame)
    local = (
        partitioned_df.repartitionById(num_partitions, "_range")
        .withColumns(local_aggs)
        .alias("local")
    )

    carried = _compute_range_carryover(partitioned_df, group_cols, measures).alias(
        "carried"
    )
    join_conditions = [
        F.col(f"local.{key}").eqNullSafe(F.col(f"carried.{key}"))
        for key in ("_range", *group_cols)
    ]
    # Only a range's first and last groups can span ranges, so at most two rows each are broadcast.
    return local.join(F.broadcast(carried), join_conditions, "left").select(
        *(f"local.{column}" for column in df.columns),
        *(
            measure.merge(F.col(f"local.{name}"), F.col(f"carried.{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _compute_range_carryover(
    partitioned_df: DataFrame, group_cols: list[str], measures: dict[str, Measure]
) -> DataFrame:
    """For groups that span multiple ranges, compute each range's carryover from the others."""
    subtotals = partitioned_df.groupBy("_range", *group_cols).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_carryover(name: str, measure: Measure) -> Column:
        if measure.over_whole_group:
            return F.sum(name).over(full_frame) - F.coalesce(name, F.lit(0))
        return measure.aggregate(name).over(preceding_frame)

    return subtotals.select(
        "_range",
        *group_cols,
        F.count("*").over(full_frame).alias("_stretches"),
        *(
            compute_carryover(name, measure).alias(name)
            for name, measure in measures.items()
        ),
    ).filter(F.col("_stretches") > 1)


def _null_safe_add(local: Column, carried: Column) -> Column:
    return F.coalesce(local + carried, local, carried)
