"""Scalability tests: keep full rows out of shuffles and per-task tables wherever possible."""

import pytest

from cardmart.catalog import all_queries, sql_definitions
from cardmart.operators import screening
from cardmart.operators.charges import exclude_known_statements
from cardmart.operators.joins import BYTES_PER_KEY, count_keys, broadcast_hot_keys_join
from cardmart.sources.scratch import stage
from tests.building import (
    line,
    add_line_numbers,
    statement_file_name,
    transaction,
    make_warehouse_tables,
    write_tables,
)
from tests.comparing import assert_matches_sql, rows

ROW_COUNT = 12_000


def merchant(row_index: int) -> str:
    """Return a synthetic merchant name: rare for every twentieth row, otherwise one of a few common ones."""
    return f"LOJA {pow(7, row_index % 20 or row_index, 10**150)}"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    dates = [f"{i % 23 + 1}/{i % 11 + 1}/{2020 + i % 3}" for i in range(ROW_COUNT)]
    lines = [
        line(merchant_raw=merchant(i), brl_raw=str(i), date_raw=dates[i])
        for i in range(ROW_COUNT)
    ]
    lines += [
        lines[1],
        {**lines[2], "source_file": statement_file_name(5)},
        {**lines[3], "usd_raw": "2"},
    ]
    warehouse_tables = make_warehouse_tables(
        [transaction(merchant=merchant(i)) for i in range(0, 11_000, 10)]
    )
    tables = {**warehouse_tables, "statement_lines": add_line_numbers(lines)}
    return write_tables(tmp_path_factory.mktemp("growth"), tables)


@pytest.fixture
def shuffles_of(spark, request):
    """Return a function that materializes a DataFrame and returns it with its write metrics.

    The metrics are shuffled rows, shuffled bytes and rows written to files, each per input line.
    Stages with few rows, such as those for a dimension table, are excluded.
    """
    sc = spark.sparkContext
    jvm_sc = spark.sparkContext._jsc.sc()
    tag = request.node.name

    def measure(build_df):
        sc.addJobTag(tag)
        try:
            result_df = stage(build_df())
        finally:
            sc.removeJobTag(tag)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
        attempts = list(map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids))
        output_counts = [
            attempt.outputRecords()
            for attempt in attempts
            if attempt.outputRecords() > ROW_COUNT / 4
        ]
        large_shuffles = [
            attempt
            for attempt in attempts
            if attempt.shuffleWriteRecords() > ROW_COUNT / 4
        ]
        return result_df, {
            "rows": round(
                sum(attempt.shuffleWriteRecords() for attempt in large_shuffles)
                / ROW_COUNT
            ),
            "bytes": round(
                sum(attempt.shuffleWriteBytes() for attempt in large_shuffles)
                / ROW_COUNT
            ),
            "written": round(sum(output_counts) / ROW_COUNT),
        }

    return measure


@pytest.fixture
def shuffled(spark, configure, data_dir, shuffles_of):
    """Return a function that checks a query against its SQL definition and returns its metrics.

    The broadcast threshold is lowered so that the merchant dimension is too large to broadcast.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})

    def measure(query_name, definition_name=None, ignored_columns=()):
        result_df, metrics = shuffles_of(
            lambda: all_queries()[query_name](spark, data_dir)
        )
        sql = sql_definitions()[definition_name or query_name]
        assert_matches_sql(result_df.drop(*ignored_columns), sql, data_dir)
        return metrics

    return measure


@pytest.mark.parametrize("room", [0, 3, 1000])
def test_broadcast_hot_keys_join_matches_plain_join(spark, configure, room):
    configure({"spark.sql.autoBroadcastJoinThreshold": room * BYTES_PER_KEY})
    skewed_df = spark.range(300).selectExpr(
        "id", "nullif(if(id < 200, id % 3, id), 2) AS key"
    )
    lookup_df = spark.range(0, 600, 4).selectExpr("id % 300 AS key", "id AS value")
    key_counts_df = stage(count_keys(skewed_df, ["key"]).join(lookup_df, "key", "left"))
    joined_df = broadcast_hot_keys_join(skewed_df, key_counts_df, ["key"], ["id"])
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", "left"))


def test_known_statements_are_filtered_before_shuffle(spark, configure, shuffles_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df = stage(
        spark.range(ROW_COUNT).selectExpr(
            "string(nullif(id % 100, 0)) AS source_file", "id"
        )
    )
    known_df = spark.range(2, 200).selectExpr("string(id) AS source_file")
    new_lines_df, metrics = shuffles_of(
        lambda: exclude_known_statements(lines_df, known_df)
    )
    assert rows(new_lines_df) == rows(
        lines_df.join(known_df, "source_file", "left_anti")
    )
    assert metrics["rows"] == 0


def test_stored_file_names_are_deduplicated_before_shuffle(
    spark, configure, shuffles_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df = spark.range(200).selectExpr("string(nullif(id, 0)) AS source_file", "id")
    known_df = stage(
        spark.range(ROW_COUNT).selectExpr("string(nullif(id % 100, 1)) AS source_file")
    )
    new_lines_df, metrics = shuffles_of(
        lambda: exclude_known_statements(lines_df, known_df)
    )
    assert rows(new_lines_df) == rows(
        lines_df.join(known_df, "source_file", "left_anti")
    )
    assert metrics["rows"] == 0


def test_append_reads_back_facts_without_extra_shuffle(shuffled):
    assert shuffled("append_statements")["rows"] == 2


def test_duplicate_detection_groups_by_hash_first(shuffled):
    assert shuffled("duplicate_charges")["bytes"] < 20


def test_hash_collisions_do_not_produce_false_duplicates(shuffled, monkeypatch):
    monkeypatch.setattr(screening, "BITMAP_WORDS", 1)
    assert shuffled("duplicate_charges")["rows"] == 1


def test_dedup_keeps_unique_charges_without_shuffling_them(shuffled):
    assert shuffled("dedup_across_statements")["bytes"] < 14


def test_domestic_purchases_are_not_grouped(shuffled):
    assert shuffled("merge_foreign_tax_lines")["rows"] == 0
