"""Executor memory used by Python workers must not accumulate across operators."""

import platform
import re
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from cardmart.llm.batches import with_computed_columns
from cardmart.llm.memory import (
    BATCH_BYTES,
    BATCH_SETTING,
    release_memory,
    limit_batch_size,
)
from tests.comparing import rows
from tests.llm.corpus import generate_text, rude
from tests.llm.test_queries import write_corpus


def test_pipeline_stages_respect_arrow_batch_limit(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df, transform, schema):
        def check_batch_size(batch):
            if (
                batch.nbytes > 1.25 * BATCH_BYTES
                and "doc_tokens" not in batch.schema.names
            ):
                raise ValueError(f"A batch of texts has {batch.nbytes} bytes")
            return batch

        return original_map_in_arrow(
            df, lambda batches: transform(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    texts = [generate_text(seed, 3000) for seed in range(400)] + [
        rude(seed) for seed in range(1000, 1060)
    ]
    assert sum(map(len, texts)) > 1.5 * BATCH_BYTES
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts, range(400, 460))
    )
    assert rows(packed_df.filter("start = 0").select("doc_id")) == [
        (doc_id,) for doc_id in range(400)
    ]
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_text_exceeding_batch_limit_is_not_truncated(spark):
    texts_df = spark.range(3, numPartitions=1).selectExpr(
        f"repeat('a', id * {BATCH_BYTES}) AS text"
    )

    def compute_lengths(values):
        return [[len(text) for text in values.to_pylist()]]

    with limit_batch_size(spark):
        sizes = rows(
            with_computed_columns(
                texts_df, ["text"], "size long", lambda: compute_lengths, ["text"]
            )
        )
    assert sizes == [(0,), (BATCH_BYTES,), (2 * BATCH_BYTES,)]


def test_preserves_existing_session_batch_limit(spark, configure):
    configure({BATCH_SETTING: "1000"})
    with limit_batch_size(spark):
        assert spark.conf.get(BATCH_SETTING) == "1000"


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc has malloc_trim"
)
def test_release_memory_trims_fragmented_heap():
    def read_rss_kb() -> int:
        return int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    arrays = [np.ones(64 << 10, np.uint8) for _ in range(1001)]
    arrays = arrays[::100]
    rss_before = read_rss_kb()
    release_memory()
    assert rss_before - read_rss_kb() > 40_000 and all(array.all() for array in arrays)
