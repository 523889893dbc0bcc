import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from cardmart.llm import sharding
from tests.comparing import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents


@cache
def least_largest(sizes: tuple[int, ...], shards: int) -> int:
    if shards == 1:
        return sum(sizes)
    split_points = range(len(sizes) + 1)
    return min(
        max(sum(sizes[:split]), least_largest(sizes[split:], shards - 1))
        for split in split_points
    )


@pytest.mark.parametrize(
    "seed, groups, hot", [(0, 90, 0), (1, 90, 0.33), (2, 12, 0), (3, 3, 0)]
)
def test_assignment_minimizes_max_shard_size(
    spark, many_partitions, monkeypatch, seed, groups, hot
):
    monkeypatch.setattr(sharding, "PAGE_SIZE", 1000)
    rng = random.Random(seed)
    records = [
        (i, rng.randint(1, 99), 40 if rng.random() < hot else rng.randrange(groups))
        for i in range(300)
    ]
    input_df = spark.createDataFrame(records, "id long, size long, group int")
    sharded_df = sharding.assign_shards(
        input_df, F.col("size"), F.col("group"), 8, ["id"]
    )

    sorted_rows = sharded_df.orderBy("shard", "slot").collect()
    assert [row[:3] for row in sorted_rows] == sorted(
        records, key=lambda row: (row[2], row[0])
    )
    group_sizes = Counter()
    shard_sizes = Counter()
    next_slot = Counter()
    shards_by_group = defaultdict(set)
    for row in sorted_rows:
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
        shard_sizes[row.shard] += row.size
        group_sizes[row.group] += row.size
        shards_by_group[row.group].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert max(shard_sizes.values()) == least_largest(tuple(group_sizes.values()), 8)
    assert list(shard_sizes) == list(range(min(groups, 8)))


def test_write_shards_preserves_edge_cases_and_colocates_duplicates(spark, tmp_path):
    input_df = documents(spark, [*EDGE_CASE_TEXTS, "long " * 100_000])
    input_df = input_df.union(
        spark.createDataFrame([(None, "x", None), (4, "x", "xx")], DOCUMENTS_SCHEMA)
    )
    input_df = input_df.withColumns(
        {name: F.lit("other") for name in ("row", "end", "size", "shard")}
    )
    sharding.write_shards(input_df, str(tmp_path / "shards"), 3)

    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(output_df.select(input_df.drop("shard").columns)) == rows(
        input_df.drop("shard")
    )
    duplicates = output_df.filter("text = 'x'").orderBy("slot").collect()
    assert [
        (row.doc_id, row.shard, row.slot - duplicates[0].slot) for row in duplicates
    ] == [
        (doc_id, duplicates[0].shard, slot) for slot, doc_id in enumerate([None, 4, 4])
    ]


def test_empty_input_returns_no_rows(spark):
    sharded_df = sharding.assign_shards(
        documents(spark, []), F.lit(1), F.col("text"), 8
    )
    assert sharded_df.collect() == []
