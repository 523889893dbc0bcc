"""Test reading statement files. The malformed files are synthetic."""

import csv

import pytest

from cardmart.errors import NoStatementsError
from cardmart.functions.text import MISSING_MARKERS
from cardmart.model import RAW_HEADERS
from cardmart.sources.archive import create_landing_folder, restore_files
from cardmart.sources.statements import (
    read_statements,
    get_parsed_lines,
    get_malformed_lines,
)
from tests.building import (
    HEADER,
    csv_file,
    csv_line,
    make_dataframe,
    statement_file_name,
    write_files,
)
from tests.comparing import sort_rows, rows
from tests.odd_data import generate_edge_case_tables


def read_with_python(file_name, content):
    lines = [
        line for line in content.removeprefix(b"\xef\xbb\xbf").splitlines() if line
    ]
    for line_no, line in enumerate(lines[1:], 1):
        try:
            header, fields = csv.reader(
                [lines[0].decode(), line.decode()], delimiter=";"
            )
        except UnicodeDecodeError:
            continue
        if len(fields) <= len(header):
            record = dict(
                pair for pair in zip(header, fields) if pair[1] not in MISSING_MARKERS
            )
            yield (file_name, line_no, *map(record.get, RAW_HEADERS.values()))


def test_parsed_fields_match_python_csv_module(spark, odd_dir):
    expected = [
        fields
        for file in generate_edge_case_tables()["statement_files"]
        if file["file_name"].startswith("Fatura_")
        and file["file_name"].endswith(".csv")
        for fields in read_with_python(file["file_name"], file["content"])
    ]
    lines_df = read_statements(spark, create_landing_folder(spark, odd_dir))
    assert rows(get_parsed_lines(lines_df)) == sort_rows(expected)


@pytest.mark.parametrize("whole_file_bytes", [0, 2000])
def test_split_read_matches_whole_file_read(
    spark, odd_dir, configure, whole_file_bytes
):
    folder = create_landing_folder(spark, odd_dir)
    expected = rows(read_statements(spark, folder))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert rows(read_statements(spark, folder, whole_file_bytes)) == expected


def test_malformed_lines_preserve_raw_bytes_and_line_numbers(spark, tmp_path):
    latin1_line = csv_line().encode("latin-1")
    extra_field_line = f"{csv_line()};".encode()
    valid_line = csv_line(merchant_raw='"\ufffd; ""B"""').encode()
    content = b"\r\n".join(
        [HEADER.encode(), latin1_line, b"", extra_field_line, valid_line]
    )
    lines_df = read_statements(
        spark, write_files(tmp_path, {statement_file_name(): content})
    )
    assert rows(get_malformed_lines(lines_df).drop("source_file")) == [
        (1, "encoding", len(latin1_line), latin1_line),
        (2, "too_many_fields", len(extra_field_line), extra_field_line),
    ]
    assert rows(get_parsed_lines(lines_df).select("line_no", "merchant_raw")) == [
        (3, '\ufffd; "B"')
    ]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    merchant = 'a;"' * 50_000
    quoted = '"' + merchant.replace('"', '""') + '"'
    folder = write_files(
        tmp_path, {statement_file_name(): csv_file(csv_line(merchant_raw=quoted))}
    )
    assert (
        get_parsed_lines(read_statements(spark, folder)).first().merchant_raw
        == merchant
    )


def test_raises_when_folder_has_no_statements(spark, tmp_path):
    for folder in (
        write_files(tmp_path, {"notes.csv": csv_file()}),
        str(tmp_path / "absent"),
    ):
        with pytest.raises(NoStatementsError):
            read_statements(spark, folder)


@pytest.mark.parametrize("whole_file_bytes", [0, 2000])
def test_reads_only_top_level_statements_from_path_with_glob_characters(
    spark, tmp_path, whole_file_bytes
):
    file_names = ["Fatura_2024-03-20 10:15.csv", "Fatura_a.csv", "Fatura_{b}[1].csv"]
    folder = tmp_path / "br[1] {a,b}*"
    write_files(folder, dict.fromkeys(file_names, csv_file(csv_line())))
    for ignored_folder in (folder / "year=2023", folder / "old", tmp_path / "br1 a"):
        write_files(ignored_folder, {"Fatura_old.csv": csv_file(csv_line())})
    lines_df = read_statements(spark, f"{folder}/", whole_file_bytes)
    assert rows(lines_df.select("source_file")) == [(name,) for name in file_names]


@pytest.mark.parametrize("subfolder", ["year=2023", "old"])
def test_raises_when_statements_are_only_in_a_subfolder(spark, tmp_path, subfolder):
    write_files(tmp_path / subfolder, {statement_file_name(): csv_file(csv_line())})
    with pytest.raises(NoStatementsError):
        read_statements(spark, str(tmp_path))


def test_empty_statement_file_returns_no_rows(spark, tmp_path):
    assert read_statements(
        spark, write_files(tmp_path, {statement_file_name(): b""})
    ).isEmpty()


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    files = [{"file_name": "../outside.csv", "content": b"x"}]
    with pytest.raises(Exception, match="Not a plain file name"):
        restore_files(
            make_dataframe(spark, "file_name string, content binary", files),
            str(tmp_path / "in"),
        )
    assert not (tmp_path / "outside.csv").exists()
