"""Tests that loads are atomic and idempotent. All malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F
from cardmart.audits.reconciliation import reconcile_with_source
from cardmart.audits.validation import validate_load
from cardmart.errors import LoadError, NoStatementsError
from cardmart.model import FACT, TABLES
from cardmart.operators.charges import dedup_across_statements, uppercase_merchants
from cardmart.operators.cleaning import clean_transactions
from cardmart.plans import backfill, load, monthly_totals, reissues, reporting
from cardmart.sources.store import Store
from cardmart.sources.tables import read_lines
from cardmart.sources.warehouse import (
    read_load_validation,
    open_warehouse,
    register_views,
    write_warehouse,
)
from tests.building import (
    csv_file,
    csv_line,
    line,
    make_raw_lines,
    reopen_store,
    make_star,
    statement_file_name,
    transaction,
    write_files,
)
from tests.comparing import rows


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def inject_write_failure(monkeypatch, method_name, *args_prefix):
    """Patch a Store write method to raise instead of writing when its arguments start with `args_prefix`."""
    original_method = getattr(Store, method_name)

    def fail_on_match(store, *args, **kwargs):
        if args[: len(args_prefix)] == args_prefix:
            raise SimulatedFailure
        return original_method(store, *args, **kwargs)

    monkeypatch.setattr(Store, method_name, fail_on_match)


def read_warehouse_rows(store):
    return [rows(open_warehouse(reopen_store(store))[table]) for table in TABLES]


@pytest.fixture
def source(tmp_path):
    march_csv = csv_file(
        csv_line(), csv_line(), csv_line(date_raw="?"), csv_line(card_raw="12345")
    )
    april_csv = csv_file(csv_line(merchant_raw="loja azul"), f"{csv_line()};")
    return write_files(
        tmp_path / "landing",
        {statement_file_name(3): march_csv, statement_file_name(4): april_csv},
    )


def test_optional_rules_are_applied_in_order(spark, source, store):
    rules = [uppercase_merchants, dedup_across_statements]
    assert (
        load.load_warehouse(spark, source, store.root, rules=rules).facts.count() == 2
    )


def test_rejected_load_leaves_warehouse_unchanged(spark, source, store, tmp_path):
    invalid_date_files = {
        statement_file_name(): csv_file(csv_line(), csv_line(date_raw="?"))
    }
    load.load_warehouse(
        spark,
        write_files(tmp_path / "good", invalid_date_files),
        store.root,
        strict=True,
    )

    with pytest.raises(
        LoadError, match=f"Line 4 of {statement_file_name(3)} cannot load: card"
    ):
        load.load_warehouse(spark, source, store.root, strict=True)
    with pytest.raises(NoStatementsError):
        load.load_warehouse(spark, write_files(tmp_path / "none", {}), store.root)
    with pytest.raises(LoadError, match="broken_column_rules"):
        rules = [lambda df: df.withColumn("card_last4", F.lit("12345"))]
        load.load_warehouse(spark, source, store.root, rules=rules)
    assert reopen_store(store).version == 1


def test_failed_refresh_preserves_previous_tables_and_can_be_retried(
    spark, store, monkeypatch
):
    raw_df = make_raw_lines(
        spark, [line(merchant_raw="NOVA"), line(merchant_raw="NOVA")]
    )
    write_warehouse(make_star(spark, [transaction(merchant="VELHA", txn_id=50)]), store)
    register_views(store, "cards")
    rows_before_refresh = read_warehouse_rows(store)
    report_sql = "SELECT txn_id, merchant FROM cards.fact_transaction NATURAL JOIN cards.dim_merchant"

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_write_failure(patch, "replace", FACT.name)
        load.full_refresh(raw_df, store)
    assert read_warehouse_rows(store) == rows_before_refresh

    load.full_refresh(raw_df, reopen_store(store))
    assert rows(spark.sql(report_sql)) == [(50, "VELHA")]
    register_views(reopen_store(store), "cards")
    assert rows(spark.sql(report_sql)) == [(1, "NOVA"), (2, "NOVA")]


def test_append_retry_does_not_lose_or_duplicate_rows(spark, store, monkeypatch):
    raw_df = make_raw_lines(spark, [line(), line(), line(merchant_raw="ADEGA NOVA")])
    write_warehouse(make_star(spark, [transaction(txn_id=50)]), store)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_write_failure(patch, "replace_part", FACT.name)
        load.append_statements(raw_df, store)

    appended_df = load.append_statements(raw_df, reopen_store(store))
    assert rows(appended_df.select("txn_id", "merchant_id")) == [
        (51, 1),
        (52, 1),
        (53, 2),
    ]
    rows_after_append = read_warehouse_rows(store)
    assert load.append_statements(raw_df, reopen_store(store)).isEmpty()
    assert read_warehouse_rows(store) == rows_after_append
    register_views(reopen_store(store), "appended")
    assert rows(spark.table("appended.dim_merchant")) == [
        (1, "LOJA AZUL"),
        (2, "ADEGA NOVA"),
    ]


def test_append_with_invalid_foreign_keys_is_not_committed(spark, store, monkeypatch):
    original_build_facts = load.build_facts
    monkeypatch.setattr(
        load,
        "build_facts",
        lambda *args: original_build_facts(*args).replace(1, 9, "card_id"),
    )
    with pytest.raises(LoadError, match="broken_references"):
        load.append_statements(make_raw_lines(spark, [line()]), store)
    assert reopen_store(store).version == 0


def test_backfill_resumes_after_failure_and_reloads_selected_batches(
    spark, store, monkeypatch
):
    file_names = [
        statement_file_name(3),
        statement_file_name(3, account=2),
        statement_file_name(4),
        "Fatura_antiga.csv",
    ]
    raw_df = make_raw_lines(
        spark, [*(line(source_file=name) for name in file_names), line(date_raw="?")]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_write_failure(patch, "replace_part", backfill.LEDGER, "2024-04")
        backfill.backfill(raw_df, store)
    store = reopen_store(store)
    for table in (backfill.LEDGER, backfill.TRANSACTIONS):
        assert store.parts(table) == ["2024-03", "other"]
    completed_paths = store.folders(backfill.TRANSACTIONS)

    expected_ledger = [
        ("2024-03", 2, 3, 2, 20),
        ("2024-04", 1, 1, 1, 10),
        ("other", 1, 1, 1, 10),
    ]
    assert rows(backfill.backfill(raw_df, store)) == expected_ledger
    april_paths = store.folders(backfill.TRANSACTIONS, ["2024-04"])
    assert rows(backfill.backfill(raw_df, store, reload=["2024-04"])) == expected_ledger
    assert store.folders(backfill.TRANSACTIONS, ["2024-04"]) != april_paths
    assert store.folders(backfill.TRANSACTIONS, ["2024-03", "other"]) == completed_paths
    assert store.read(backfill.TRANSACTIONS).count() == 4


@pytest.mark.parametrize("arrivals", [(2, 3, 3), (3, 2)])
def test_highest_revision_is_kept_regardless_of_arrival_order(spark, store, arrivals):
    def make_reissued_lines(revision):
        april_line = line(
            source_file=statement_file_name(4),
            date_raw="?" if revision == 3 else "1/1/2024",
        )
        lines = [line(brl_raw=str(revision)), april_line]
        return make_raw_lines(
            spark, [{**row, "revision": revision} for row in lines], "reissued_lines"
        )

    initial_lines = [
        line(source_file=statement_file_name(month)) for month in (3, 3, 4, 5)
    ]
    reissues.store_initial_revisions(make_raw_lines(spark, initial_lines), store)
    for revision in arrivals:
        current_df = reissues.apply_reissues(make_reissued_lines(revision), store)
    assert rows(current_df.select("source_file", "revision", "amount_brl")) == [
        (statement_file_name(3), 3, 3),
        (statement_file_name(5), 1, 10),
    ]


def test_monthly_totals_merge_is_idempotent(spark, store):
    monthly_totals.summarize_warehouse(make_star(spark, [transaction()]), store)
    raw_df = make_raw_lines(spark, [line(date_raw="17/05/2023"), line()])

    def run_merge():
        changes_df = monthly_totals.merge_statements(raw_df, reopen_store(store))
        return rows(changes_df.select("total_after", "status"))

    assert run_merge() == [(10, "new"), (20, "restated")]
    assert run_merge() == [(10, "unchanged"), (20, "unchanged")]


def test_exported_month_partition_can_be_read_independently(spark, store):
    star = make_star(spark, [transaction(), transaction(date_id=None)])
    for _ in range(2):
        assert reporting.export_flat_transactions(star, store).count() == 2
    [partition_path] = store.folders(reporting.FLAT_TABLE, ["2023-05"])
    assert rows(spark.read.parquet(partition_path).select("txn_id", "card_last4")) == [
        (1, "0042")
    ]


def test_reconciliation_detects_missing_and_unexpected_facts(spark, odd_dir):
    raw_df = read_lines(spark, odd_dir)
    facts_df = clean_transactions(raw_df)
    missing_file = facts_df.first().source_file
    corrupted_df = facts_df.replace(missing_file, "Fatura_outra.csv", "source_file")
    unbalanced_df = (
        reconcile_with_source(raw_df, corrupted_df)
        .filter("NOT balanced")
        .select("source_file")
    )
    assert set(rows(unbalanced_df)) == {(missing_file,), ("Fatura_outra.csv",)}
