"""Tests for the corpus queries and pipeline, using sample tables and synthetic cases."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardmart.llm import queries
from cardmart.sources.tables import table_path
from tests.comparing import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    rude,
    split_words,
)
from tests.llm.test_nearest import recall


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_archived_pages_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(sample_dir, "pages")).create_view("pages")
    expected = connection.execute(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert rows(queries.archived_pages(spark, sample_dir)) == sort_rows(expected)


def test_language_model_uses_only_training_folds_and_beats_add_one_baseline(
    spark, sample_dir
):
    texts = column_by_id(sample_dir, "documents", "text")
    token_counts = {
        doc_id: len(split_words(text)) + 1 for doc_id, text in texts.items()
    }
    n_train_tokens = sum(
        n for doc_id, n in token_counts.items() if assign_fold(doc_id, 7) != 2
    )
    actual = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert [(*row[:3], row.train_tokens) for row in actual] == [
        (doc_id, assign_fold(doc_id, 7) == 2, n, n_train_tokens)
        for doc_id, n in sorted(token_counts.items())
    ]
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_nearest_neighbours_meet_recall_target(spark, sample_dir):
    vectors = column_by_id(sample_dir, "embeddings", "embedding")
    results = rows(queries.nearest_neighbours(spark, sample_dir))
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
        >= 0.9
    )


def test_detects_held_out_toxic_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = column_by_id(data_dir, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in predictions)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_shard_sizes_are_balanced(spark, sample_dir):
    texts = column_by_id(sample_dir, "documents", "text")
    shard_sizes = Counter()
    for row in queries.document_shards(spark, sample_dir).collect():
        text_bytes = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row.shard] += row.size
    assert not texts
    assert [shard_sizes[shard] for shard in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.05
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.url_verdicts, ("", "", None, "allow")),
        (queries.sentence_piece_ids, (None, True, None)),
        (queries.packed_pieces, (0, 1, zlib.crc32(bytes(4)), 1, 0)),
        (queries.near_duplicate_classes, (0, 2)),
        (queries.quality_verdicts, (0, 0, 0, 0, 0, True, False)),
        (queries.archived_pages, (0, hashlib.sha256().hexdigest(), "response", None)),
        (queries.language_model_scores, (False, 1, 1, 2)),
        (queries.toxicity_scores, (False, pytest.approx(0.1), 0)),
        (queries.document_shards, (1, 0, "bytes", 0)),
    ],
)
def test_handles_nulls_in_all_non_id_columns(spark, tmp_path, query, expected):
    ids = [0, 2]
    null_strings = pa.nulls(2, pa.string())
    tables = {
        "documents": {"doc_id": ids, "text": null_strings, "lang": null_strings},
        "labels": {"doc_id": ids, "toxic": pa.nulls(2, pa.int32())},
        "pages": {"page_id": ids, "url": null_strings, "html": null_strings},
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), table_path(str(tmp_path), name))
    actual = [row[: 1 + len(expected)] for row in rows(query(spark, str(tmp_path)))]
    assert actual == [(row_id, *expected) for row_id in ids]


def write_corpus(data_dir, texts, toxic_ids) -> str:
    """Write the documents and labels tables to ``data_dir``, marking ``toxic_ids`` as toxic."""
    ids = pa.array(range(len(texts)), pa.int64())
    texts = pa.array(texts, pa.string())
    documents = {
        "doc_id": ids,
        "text": texts,
        "lang": pa.nulls(len(ids), pa.string()),
        "key": ids,
    }
    labels = {
        "doc_id": ids,
        "toxic": pa.array([int(i in toxic_ids) for i in range(len(ids))], "i4"),
    }
    for name, table in (("documents", documents), ("labels", labels)):
        pq.write_table(pa.table(table), table_path(str(data_dir), name))
    return str(data_dir)


def test_pipeline_packs_exactly_the_clean_documents(spark, tmp_path):
    clean = [generate_text(seed, 100 + seed) for seed in range(300)] + [
        generate_text(300, 30_000)
    ]
    toxic = [rude(seed) for seed in range(1000, 1060)]
    duplicates = [
        clean[0],
        clean[0],
        clean[1].replace(" ", "\n", 3),
        mutate_text(clean[299], 0, 2),
    ]
    low_quality = [
        *EDGE_CASE_TEXTS[:8],
        generate_text(400, 50).replace(" ", " | "),
        "ka lo " * 200,
    ]
    data_dir = write_corpus(
        tmp_path, [*clean, *toxic, *duplicates, *low_quality], range(301, 361)
    )
    packed_df = (
        corpus_pipeline.run(spark, data_dir).filter("start = 0").select("doc_id")
    )
    assert rows(packed_df) == [(doc_id,) for doc_id in range(len(clean))]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
