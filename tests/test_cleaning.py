"""Tests for field-level cleaning. All malformed values are synthetic."""

import logging
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from cardmart.functions import money
from cardmart.functions.text import WHITE_SPACE, strip, upper
from cardmart.model import AMOUNT_TYPE, NOT_GIVEN, UNCATEGORIZED
from cardmart.operators import queries
from cardmart.operators.charges import dedup_across_statements
from cardmart.operators.cleaning import (
    validate_lines,
    clean_transactions,
    get_rejected_lines,
)
from cardmart.sources.tables import read_lines
from tests.building import (
    make_dataframe,
    line,
    add_line_numbers,
    make_raw_lines,
    statement_file_name,
    write_tables,
)
from tests.comparing import rows

CLEANING_CASES = [
    ("date_raw", "17/03/2025", "purchase_date", date(2025, 3, 17)),
    ("date_raw", " 1/2/2025\u00a0", "purchase_date", date(2025, 2, 1)),
    ("date_raw", "10/10/1582", "purchase_date", date(1582, 10, 10)),
    ("holder_raw", None, "holder", NOT_GIVEN),
    ("holder_raw", "N/A", "holder", NOT_GIVEN),
    ("holder_raw", " N/A", "holder", "N/A"),
    ("holder_raw", "  ", "holder", ""),
    ("holder_raw", "-", "holder", "-"),
    ("holder_raw", "😀" * 100, "holder", "😀" * 100),
    ("card_raw", "", "card_last4", "0000"),
    ("card_raw", "42", "card_last4", "42"),
    ("category_raw", " - ", "category", UNCATEGORIZED),
    ("category_raw", "\t", "category", UNCATEGORIZED),
    ("category_raw", "Cafe\u0301", "category", "Cafe\u0301"),
    ("merchant_raw", '""', "merchant", NOT_GIVEN),
    ("merchant_raw", '"-"', "merchant", NOT_GIVEN),
    ("merchant_raw", "Loja  Azul ", "merchant", "Loja  Azul"),
    ("merchant_raw", ' "" A "', "merchant", " A "),
    ("brl_raw", "12,5", "amount_brl", Decimal("12.50")),
    ("brl_raw", "1,234", "amount_brl", Decimal("1.23")),
    ("brl_raw", "-2.675", "amount_brl", Decimal("-2.68")),
    ("brl_raw", "1e3", "amount_brl", Decimal("1000")),
    ("brl_raw", "0." + "9" * 60, "amount_brl", Decimal("1")),
    ("brl_raw", "0" * 60 + "7", "amount_brl", Decimal("7")),
    ("brl_raw", "1e-999999999999", "amount_brl", Decimal("0")),
    ("brl_raw", "0e999999999999", "amount_brl", Decimal("0")),
    ("brl_raw", "1.234,56", "amount_brl", Decimal("0")),
    ("brl_raw", "Infinity", "amount_brl", Decimal("0")),
    ("usd_raw", "US$ 5", "amount_usd", Decimal("0")),
    ("rate_raw", "5,12345", "fx_rate", Decimal("5.1235")),
    ("installment_raw", None, "installment_label", "Única"),
    ("installment_raw", "ÚNICA", "installment_count", 1),
    ("installment_raw", "Unica", "installment_count", None),
    ("installment_raw", " ", "installment_count", None),
    ("installment_raw", "1 / 3", "installment_count", None),
    ("installment_raw", "03/10", "installment_no", 3),
    ("installment_raw", "5/3", "installment_no", 5),
    ("installment_raw", "0/0", "installment_count", 0),
]
REJECTION_CASES = [
    ({"date_raw": None}, "date"),
    ({"date_raw": "31/02/2025"}, "date"),
    ({"date_raw": "2025-03-17"}, "date"),
    ({"date_raw": "17/03/25"}, "date"),
    ({"date_raw": "17/03/2025 10:00"}, "date"),
    ({"date_raw": "?", "card_raw": "12345"}, "date"),
    ({"holder_raw": "H" * 101, "card_raw": "12345"}, "holder"),
    ({"card_raw": "12345"}, "card"),
    ({"category_raw": "C" * 201}, "category"),
    ({"merchant_raw": "M" * 201}, "merchant"),
    ({"installment_raw": "x" * 21}, "installment"),
    ({"installment_raw": "2147483648/2"}, "installment"),
    ({"brl_raw": "-9999999999.995"}, "amount"),
    ({"usd_raw": "1e999999999999"}, "amount"),
    ({"rate_raw": "10000"}, "amount"),
    ({"source_file": "F" * 51}, "source_file"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    raw_df = make_raw_lines(
        spark, [line(**{field: value}) for field, value, _, _ in CLEANING_CASES]
    )
    return {row.line_no: row for row in clean_transactions(raw_df).collect()}


@pytest.mark.parametrize("line_no, case", list(enumerate(CLEANING_CASES, 1)))
def test_field_is_cleaned(cleaned, line_no, case):
    _, _, column, expected = case
    assert cleaned[line_no][column] == expected


def test_rejected_line_gets_first_matching_reason(spark):
    validated_df = validate_lines(
        make_raw_lines(spark, [line(**overrides) for overrides, _ in REJECTION_CASES])
    )
    assert [row.reason for row in validated_df.orderBy("line_no").collect()] == [
        reason for _, reason in REJECTION_CASES
    ]


def test_each_line_is_either_accepted_or_rejected(spark, odd_dir):
    raw_df = read_lines(spark, odd_dir)
    key_columns = ["source_file", "line_no"]
    combined_df = (
        clean_transactions(raw_df)
        .select(key_columns)
        .union(get_rejected_lines(raw_df).select(key_columns))
    )
    assert rows(combined_df) == rows(raw_df.select(key_columns))


def test_warns_when_dropping_lines_with_invalid_dates(spark, tmp_path, caplog):
    lines = add_line_numbers(
        [line(), line(date_raw=None), line(date_raw="?"), line(date_raw="?")]
    )
    with caplog.at_level(logging.WARNING):
        queries.clean_transactions(
            spark, write_tables(tmp_path, {"statement_lines": lines})
        )
    assert "Dropping 3 lines" in caplog.text


def evaluate_expression(spark, expression, texts):
    df = make_dataframe(spark, "text string", [{"text": text} for text in texts])
    return dict(df.select("text", expression(F.col("text"))).collect())


def test_strip_matches_python_for_leading_and_trailing_characters(spark):
    edge_chars = [
        "",
        *WHITE_SPACE,
        "\x00",
        "\x1f",
        "!",
        "~",
        "\x7f",
        "¡",
        "à",
        "ÿ",
        "\u200b",
        "😀",
    ]
    texts = ["".join(parts) for parts in product(edge_chars, ["", "a b"], edge_chars)]
    assert evaluate_expression(spark, strip, texts) == {
        text: text.strip(WHITE_SPACE) for text in texts
    }


def test_parse_number_matches_python_decimal_for_short_strings(spark):
    def parse_with_decimal(text):
        if not re.fullmatch(r"[+-]?(\d+[.,]?\d*|[.,]\d+)(e[+-]?\d+)?", text):
            return Decimal(0)
        number = Decimal(text.replace(",", "."))
        overflows = abs(number) >= Decimal("9999999999.995")
        return None if overflows else number.quantize(money.CENT, ROUND_HALF_UP)

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("059.,-e", repeat=length)
    ]
    actual = evaluate_expression(
        spark, lambda text: money.parse_number(text, AMOUNT_TYPE), texts
    )
    assert actual == {text: parse_with_decimal(text) for text in texts}


def test_cents_conversion_is_exact_across_magnitudes(spark):
    rng = Random(1)
    cent_values = [
        rng.randrange(1 - 10**digits, 10**digits)
        for digits in range(1, 13)
        for _ in range(500)
    ]
    expected = {
        str(cents * money.CENT): cents
        for cents in [*cent_values, 10**12 - 1, 1 - 10**12]
    }
    assert (
        evaluate_expression(
            spark, lambda text: money.cents(text.cast(AMOUNT_TYPE)), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "amount, n, expected",
    [("100.00", 20_001, "0.00"), ("0.03", 2, "0.02"), ("-0.03", 2, "-0.02")],
)
def test_mean_rounds_half_up_without_double_rounding(spark, amount, n, expected):
    mean = money.mean(F.lit(Decimal(amount)), F.lit(n).cast("bigint"))
    assert spark.range(1).select(mean).first()[0] == Decimal(expected)


def test_upper_uses_full_unicode_case_mapping(spark):
    texts = ["Straße", "ﬁm", "Não informado", "ǆ", "iı"]
    assert evaluate_expression(spark, upper, texts) == {
        text: text.upper() for text in texts
    }


def test_dedup_keeps_all_copies_in_first_statement_only(spark):
    march = line(source_file=statement_file_name(3))
    april = line(source_file=statement_file_name(4))
    next_installment = line(source_file=statement_file_name(4), installment_raw="2/3")
    lines_df = clean_transactions(
        make_raw_lines(spark, [april, march, march, next_installment])
    )
    deduplicated_df = dedup_across_statements(lines_df)
    assert rows(deduplicated_df.select("line_no")) == [(2,), (3,), (4,)]
    assert rows(dedup_across_statements(deduplicated_df)) == rows(deduplicated_df)
