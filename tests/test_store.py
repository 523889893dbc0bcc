"""Test table publishing and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardmart.errors import ConcurrentWriteError
from cardmart.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    scratch_scope,
    stage,
)
from tests.building import make_dataframe, reopen_store
from tests.comparing import rows


def table(spark, *entries):
    records = [dict(zip(("month", "key", "value"), entry)) for entry in entries]
    return make_dataframe(spark, "month string, key int, value int", records)


def test_drafts_become_visible_atomically_on_publish(spark, store):
    store.save("a", spark.range(1))
    drafts = store.replace("a", spark.range(2)), store.replace("b", spark.range(3))
    assert reopen_store(store).read("a").count() == 1 and "b" not in reopen_store(store)

    store.publish(*drafts)
    assert [reopen_store(store).read(name).count() for name in "ab"] == [2, 3]


def test_reader_keeps_its_snapshot_after_overwrite(spark, store):
    snapshot_df = store.save("a", spark.range(1))
    snapshot_folders = store.folders("a")
    store.save("a", spark.range(2))
    assert snapshot_df.count() == 1
    assert store.unused_folders() == snapshot_folders


def test_upsert_rewrites_only_affected_partitions(spark, store):
    partition_col = F.col("month")
    entries = [("jan", 1, 0), ("feb", 1, 0), ("feb", 2, 0), ("a/b: 5%", 1, 0)]
    store.save("t", table(spark, *entries), partition_col)
    unaffected_folders = store.folders("t", ["jan"])

    keys_df = table(spark, ("feb", 1, 0), ("a/b: 5%", 1, 0)).drop("value")
    store.publish(
        store.upsert("t", table(spark, ("feb", 1, 9)), keys_df, partition_col)
    )
    assert rows(store.read("t")) == [("feb", 1, 9), ("feb", 2, 0), ("jan", 1, 0)]
    assert store.folders("t", ["jan"]) == unaffected_folders
    assert store.parts("t") == ["feb", "jan"]


def test_stale_writer_raises_concurrent_write_error(spark, store):
    reopen_store(store).save("a", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        store.save("a", spark.range(2))
    assert reopen_store(store).read("a").count() == 1


def test_reading_unpublished_table_raises(store):
    with pytest.raises(FileNotFoundError, match="No table a"):
        store.read("a")


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = new_scratch_path(spark, "trial")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    def get_first_file(staged_df):
        return Path(staged_df.inputFiles()[0].removeprefix("file:"))

    outer_file = get_first_file(stage(spark.range(3)))
    with scratch_scope(spark):
        inner_file = get_first_file(stage(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()
