"""End-to-end CLI tests, from loading statement files to generating reports."""

from cardmart.catalog import all_queries
from cardmart.cli import main
from cardmart.sources.database import configured_database
from cardmart.sources.store import Store
from tests.building import csv_file, csv_line, statement_file_name, write_files
from tests.comparing import rows


def test_load_append_and_report(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    initial_files = {
        "Fatura_2025-03-20.csv": csv_file(csv_line(merchant_raw='"Loja Azul"'))
    }
    source_dir = write_files(tmp_path / "landing", initial_files)
    assert (
        main(["load", source_dir, warehouse_dir, "--strict", "--uppercase-merchants"])
        == 0
    )

    write_files(
        tmp_path / "landing",
        {statement_file_name(): csv_file(csv_line(brl_raw="5,50"))},
    )
    assert main(["append", source_dir, warehouse_dir, "--schema", "mart"]) == 0
    assert spark.table("mart.fact_transaction").count() == 2
    for command in ("validate", "repair"):
        assert main([command, warehouse_dir]) == 0
    for command in ("reports", "export"):
        assert main([command, warehouse_dir, output_dir]) == 0
    assert rows(Store(spark, output_dir).read("top_merchants").select("n")) == [(2,)]

    capsys.readouterr()
    assert main(["query", "spend_by_card", warehouse_dir]) == 0
    assert "15.50" in capsys.readouterr().out


def test_watch_database_and_runs_commands_print_totals(spark, tmp_path, capsys):
    source_dir = write_files(
        tmp_path / "landing",
        {statement_file_name(): csv_file(csv_line(brl_raw="7.25"))},
    )
    url = configured_database(spark).url
    log_dir = str(tmp_path / "log")
    watch_command = ["watch", source_dir, str(tmp_path / "loaded")]
    for command in (
        watch_command,
        ["database", source_dir, url, log_dir],
        ["runs", log_dir],
    ):
        assert main(command) == 0
        assert "7.25" in capsys.readouterr().out


def test_failures_log_error_and_return_nonzero_exit_code(
    spark, odd_dir, tmp_path, caplog
):
    assert main(["load", str(tmp_path), str(tmp_path / "warehouse")]) == 1
    assert "matches Fatura_*.csv" in caplog.text
    assert main(["validate", odd_dir]) == 1
    assert "breaks its constraints" in caplog.text


def test_every_query_is_listed(capsys):
    assert main(["list"]) == 0
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
