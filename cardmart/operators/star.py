"""Build the star schema from cleaned lines and map between natural and surrogate keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import DAY_NAMES, MONTH_NAMES
from cardmart.model import (
    DIM_DATE,
    DIMENSION_IDS,
    DIMENSIONS,
    FACT,
    LINE_KEY,
    NATURAL_KEYS,
    Star,
    Table,
)
from cardmart.operators.joins import (
    count_keys,
    fits_broadcast,
    broadcast_hot_keys_join,
    salted_join,
)
from cardmart.operators.running import (
    add_row_numbers,
    number_sorted_rows,
    range_partition_and_sort,
)
from cardmart.session import run_concurrently
from cardmart.sources.scratch import stage

Dimensions = Star | Mapping[Table, DataFrame]


def calendar_parts(df: DataFrame) -> DataFrame:
    """Add the day, month, quarter, year and weekday (Monday is 0) of ``purchase_date``."""
    extractors = {
        "day": F.dayofmonth,
        "month": F.month,
        "quarter": F.quarter,
        "year": F.year,
        "weekday": F.weekday,
    }
    return df.withColumns(
        {name: extract("purchase_date") for name, extract in extractors.items()}
    )


def calendar_names(df: DataFrame) -> DataFrame:
    """Add the Portuguese names of ``weekday`` and ``month``."""
    return df.withColumns(
        {
            "day_name": F.lit(list(DAY_NAMES))[F.col("weekday")],
            "month_name": F.lit(list(MONTH_NAMES))[F.col("month") - 1],
        }
    )


def assign_txn_ids(
    lines: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    condition: Column | None = None,
    after: int = 0,
) -> DataFrame:
    """Stage lines with a sequential ``txn_id`` in file and line order, starting at ``after`` + 1.

    ``transform`` must be a narrow transformation (no shuffle), such as cleaning. It runs after the
    sort, because the sort reads its input twice. Transformed lines that fail ``condition`` get a
    null id.
    """
    return number_sorted_rows(
        transform(range_partition_and_sort(lines, LINE_KEY)), FACT.id, after, condition
    )


def build_star(lines: DataFrame) -> Star:
    """Build the fact table and four dimensions from clean lines numbered by ``assign_txn_ids``."""

    def build_members(dimension: Table) -> DataFrame:
        return build_dimension(
            count_keys(lines, dimension.natural_key), dimension, counted=True
        )

    member_dfs = run_concurrently(
        lines.sparkSession, (partial(build_members, table) for table in DIMENSIONS)
    )
    members = dict(zip(DIMENSIONS, member_dfs))
    dimensions = (
        members[dimension].select(*dimension.columns) for dimension in DIMENSIONS
    )
    return Star(*dimensions, build_facts(lines, members))


def build_dimension(
    lines: DataFrame, dimension: Table, after: int = 0, counted: bool = False
) -> DataFrame:
    """Build one member per natural key, with ids assigned in key order from ``after`` + 1.

    If ``counted`` is true, ``lines`` must come from ``count_keys``, and its ``n`` is preserved.
    """
    keys = lines if counted else lines.select(*dimension.natural_key).distinct()
    members = add_row_numbers(keys, dimension.natural_key, dimension.id, after)
    return calendar_names(calendar_parts(members)) if dimension is DIM_DATE else members


def build_facts(
    lines: DataFrame, members: Dimensions, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one fact per numbered line. ``members`` must have unique keys and line counts ``n``.

    Each file is sorted in statement order, so Parquet statistics allow data skipping for filters
    on ``source_file`` or ``txn_id``.
    """
    keyed_df = _join_dimensions(
        lines, members, attrgetter("natural_key"), [FACT.id], counted=True
    )
    return keyed_df.select(*FACT.columns, *keep).sortWithinPartitions(FACT.id)


def get_max_id(df: DataFrame, table: Table) -> int | None:
    """Return the highest surrogate key in use, or None if there is none."""
    return df.agg(F.max(table.id)).first()[0]


def deduplicate_members(members: DataFrame, dimension: Table) -> DataFrame:
    """Deduplicate members by natural key, keeping the lowest id."""
    return members.groupBy(*dimension.natural_key).agg(
        F.min(dimension.id).alias(dimension.id)
    )


def find_orphan_ids(
    facts: DataFrame, members: DataFrame, dimension: Table
) -> DataFrame:
    """Return the distinct foreign keys in ``facts`` that have no matching dimension member."""
    # Spark would push an anti-join below the distinct, exposing it to skew from hot keys.
    known_ids = members.select(dimension.id, F.lit(True).alias("is_known"))
    referenced_ids = (
        facts.select(dimension.id)
        .dropna()
        .distinct()
        .join(known_ids, dimension.id, "left")
    )
    return referenced_ids.filter(F.isnull("is_known")).select(dimension.id)


def filter_orphan_facts(facts: DataFrame, star: Star, dimension: Table) -> DataFrame:
    """Drop facts with no matching dimension member. ``facts`` must be a subset of ``star.facts``.

    If the dimension is too large to broadcast, the orphan ids are found first and anti-joined.
    There are usually few of them, so the facts still need no shuffle.
    """
    members = star[dimension].select(dimension.id)
    if fits_broadcast(members):
        return facts.join(members, dimension.id, "left_semi")
    orphan_ids = stage(find_orphan_ids(star.facts, members, dimension))
    non_null_facts = facts.dropna(subset=dimension.id)
    return salted_join(
        non_null_facts, orphan_ids, [dimension.id], [FACT.id], "left_anti"
    )


def resolve_keys(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the four dimension ids to each line, or null where the natural key has no match.

    Duplicate natural keys resolve to the lowest id, so the join never fans out. The lines are also
    read to count their keys, so stage them first if they are expensive to compute.
    """
    id_lookups = {
        dimension: deduplicate_members(dimensions[dimension], dimension)
        for dimension in DIMENSIONS
    }
    return _join_dimensions(lines, id_lookups, attrgetter("natural_key"), LINE_KEY)


def is_resolved() -> Column:
    """Return a condition that is true when all four dimension ids are non-null."""
    return ~F.greatest(*(F.isnull(id_column) for id_column in DIMENSION_IDS))


def drop_unresolved(keyed_df: DataFrame) -> DataFrame:
    """Drop lines with a null in any of the four dimension ids."""
    return keyed_df.dropna(subset=DIMENSION_IDS)


def count_unresolved(keyed_df: DataFrame) -> dict[str, int]:
    """Count the lines with no matching member, per dimension."""
    null_counts = (
        F.count_if(F.isnull(dimension.id)).alias(dimension.name)
        for dimension in DIMENSIONS
    )
    return keyed_df.agg(*null_counts).first().asDict()


def with_natural_keys(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add natural key columns after the ids. They are null where an id is null or unknown."""
    members = {
        table: dimensions[table].select(table.id, *table.natural_key)
        for table in DIMENSIONS
    }
    joined_df = _join_dimensions(
        facts, members, lambda dimension: [dimension.id], [FACT.id]
    )
    id_cols = (FACT.id, *DIMENSION_IDS)
    other_cols = (name for name in facts.columns if name not in id_cols)
    return joined_df.select(*id_cols, *NATURAL_KEYS, *other_cols)


def _join_dimensions(
    df: DataFrame,
    members: Dimensions,
    get_join_keys: Callable[[Table], Sequence[str]],
    by: Sequence[str],
    counted: bool = False,
) -> DataFrame:
    """Left-join all four dimensions, shuffling only rows with infrequent keys in large dimensions.

    If ``counted`` is true, ``members`` already include each key's row count ``n``.
    """
    joined_df = df
    for dimension in DIMENSIONS:
        join_keys = list(get_join_keys(dimension))
        dim_df = members[dimension]
        if fits_broadcast(dim_df.drop("n")):
            joined_df = joined_df.join(dim_df.drop("n"), join_keys, "left")
        else:
            lookup_df = (
                dim_df
                if counted
                else stage(count_keys(df, join_keys).join(dim_df, join_keys, "left"))
            )
            joined_df = broadcast_hot_keys_join(joined_df, lookup_df, join_keys, by)
    return joined_df
