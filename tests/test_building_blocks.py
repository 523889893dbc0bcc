"""Test row numbering, running aggregates and connected components across multiple partitions.

Results are compared with pure-Python reference implementations.
"""

from random import Random

import pytest
from pyspark.sql import functions as F

from cardmart.operators.components import connected_components
from cardmart.operators.running import (
    group_sum,
    add_row_numbers,
    running_max,
    running_sum,
    with_running_measures,
)
from tests.building import make_dataframe
from tests.comparing import sort_rows, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_in_code_point_order(spark, partitions):
    names = [
        f"{prefix}{number}"
        for prefix in ("😀", "＠", "é", "a", "Z", "")
        for number in range(40)
    ]
    df = make_dataframe(
        spark, "name string", [{"name": name} for name in names]
    ).repartition(partitions)
    assert rows(add_row_numbers(df, ["name"], "id", after=10)) == list(
        enumerate(sorted(names), 11)
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_running_measures_span_range_partitions(spark, by):
    rng = Random(3)
    records = [
        {
            "group": rng.choice((0, 0, None, rng.randrange(1, 30))),
            "step": step,
            "value": rng.choice((None, rng.randrange(-50, 50))),
        }
        for step in range(600)
    ]

    def compute_expected(row):
        group = [
            other for other in records if all(other[key] == row[key] for key in by)
        ]
        non_null_rows = [other for other in group if other["value"] is not None]
        window = [
            other["value"] for other in non_null_rows if other["step"] >= row["step"]
        ]
        group_total = (
            sum(other["value"] for other in non_null_rows) if non_null_rows else None
        )
        return (
            *row.values(),
            sum(window) if window else None,
            max(window, default=None),
            group_total,
        )

    result_df = with_running_measures(
        make_dataframe(spark, "group int, step int, value int", records),
        by,
        [F.desc("step")],
        so_far=running_sum("value"),
        peak=running_max("value"),
        overall=group_sum("value"),
    )
    assert rows(result_df) == sort_rows(map(compute_expected, records))


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(7000).withColumn("group", F.lit(1))
    result_df = with_running_measures(df, ["group"], ["id"], so_far=running_sum("id"))
    partition_sizes = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("so_far").alias("n"))
        .collect()
    )
    assert max(size.n for size in partition_sizes) < 2000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(5)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(130)),
        (5000, 5000),
        (5001, None),
    ]
    components = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = frozenset({a, b, *components.get(a, ()), *components.get(b, ())})
            components.update(dict.fromkeys(merged, merged))

    edges_df = make_dataframe(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges * 2]
    )
    actual = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(components.values()))
    )
