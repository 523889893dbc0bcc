"""Generate a small edge-case dataset with ties, duplicates, nulls and boundary values.

All data is synthetic, and the malformed strings and bytes are intentional.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from cardmart.model import (
    BILL_PAYMENT,
    NOT_GIVEN,
    RAW_FIELDS,
    RAW_HEADERS,
    UNCATEGORIZED,
)
from tests.building import (
    HEADER,
    csv_file,
    csv_line,
    line,
    add_line_numbers,
    statement_file_name,
    transaction,
    make_warehouse_tables,
)

BLANKS = (None, "", " ", "-", " - ", "NA", " NA", "null", "#N/A", "\t", "\u00a0")
AMOUNTS = (
    "12,5",
    "-7.10",
    "+3",
    "1e3",
    "1.5E-1",
    "0.005",
    "-0.005",
    "0.0049",
    ".5",
    "5.",
    "1.234,56",
    "R$ 5",
    "abc",
    "1_000",
    "inf",
    "９",
    "9999999999.99",
    "9999999999.995",
    "-1e10",
    " 4.20\u2003",
)
EDGE_CASE_FIELDS = {
    "date_raw": (
        "1/2/2024",
        "29/02/2023",
        "29/02/2024",
        "2024-02-17",
        "17/02/24",
        "17/02/0224",
        "31/12/9999",
        "17/02/2024 10:30",
        " 17/02/2024\t",
        "00/01/2024",
        "01/01/0000",
    ),
    "holder_raw": (
        "alex lima",
        "ALEX  LIMA",
        "H" * 100,
        "H" * 101,
        "😀" * 100,
        NOT_GIVEN,
    ),
    "card_raw": ("42", "12345", " 0042 ", "0000"),
    "category_raw": ("transporte", "Cafe\u0301", "Café", "C" * 201, UNCATEGORIZED),
    "merchant_raw": (
        '"LOJA AZUL "',
        '""',
        '"-"',
        'A "B"; C',
        "loja azul",
        "Straße",
        "😀",
        "＠",
        "M" * 200,
        "M" * 201,
        "O'LOJA",
        NOT_GIVEN,
    ),
    "installment_raw": (
        "ÚNICA",
        "Unica",
        "1 / 3",
        "5/3",
        "0/0",
        "03/10",
        "1/2147483647",
        "1/2147483648",
        "١/٣",
        "parcela sem numero definido",
    ),
    "usd_raw": AMOUNTS,
    "rate_raw": ("5,25", "5.12345", "9999.99994", "9999.99995", "x"),
    "brl_raw": AMOUNTS,
}
IRREGULAR_NAMES = (
    "Fatura_2024-03-10_0000000001 (1).csv",
    "Fatura_2024-03-10_0000000002_via+2.csv",
    "Fatura_2024-02-30_0000000003.csv",
    "Fatura_2024-03-10_123.csv",
    "Fatura_100%_[março].csv",
    f"Fatura_{'x' * 45}.csv",
)
HOLDERS = (
    "ALEX LIMA",
    "BIA COSTA",
    "CAIO REIS",
    "DANI MELO",
    "EDU PAZ",
    "FLOR DIAS",
    "GIL MAIA",
)
CATEGORIES = ("Transporte", "Mercado", "Café", "Viagem", UNCATEGORIZED)
MERCHANTS = (
    "LOJA AZUL",
    "Loja Azul 12",
    "PAG*LOJA AZUL",
    "LOJA AZUIL",
    "LOJA AZUILS",
    "LOJA ZAUL",
    "AÇAÍ DO PORTO",
    "ACAI DO PORTA",
    "BAR 1",
    "BAR 2",
    "123",
    "456",
    "FIM*",
    BILL_PAYMENT,
    NOT_GIVEN,
    "Z" * 250,
    "Z" * 251,
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    regular_names = [
        statement_file_name(month, account)
        for account in range(1, 8)
        for month in range(1, 9)
    ]
    file_names = [*rng.sample(regular_names, 34), *IRREGULAR_NAMES]
    lines = [row for name in file_names for row in _generate_statement_lines(rng, name)]
    duplicate_name = file_names[0].replace(".csv", " (2).csv")
    lines += [
        {**row, "source_file": duplicate_name}
        for row in lines
        if file_names[0] in row.values()
    ]
    # The latest month contains only a rejected line.
    lines += add_line_numbers([line(source_file=statement_file_name(12), date_raw="?")])
    return {
        "statement_lines": rng.sample(lines, len(lines)),
        "reissued_lines": _generate_reissued_lines(
            rng, [*file_names[:6], file_names[-2], statement_file_name(1, account=99)]
        ),
        "statement_files": _generate_statement_files(rng),
        **_generate_warehouse_tables(rng, already_loaded=file_names[7]),
    }


def _generate_statement_lines(
    rng: Random, file_name: str, **extra_fields
) -> list[dict]:
    received_at = datetime(2024, 2, 1) + timedelta(hours=12 * rng.randrange(60))
    account = int(file_name[18:28]) if file_name[18:28].isdigit() else 0
    lines = []
    for _ in range(rng.randrange(5, 50)):
        fields = {
            "date_raw": f"{rng.choice((1, 17, 28))}/{rng.choice((1, 2))}/2024",
            "holder_raw": HOLDERS[
                (account + rng.choice((0, 0, account % 2))) % len(HOLDERS)
            ],
            "category_raw": rng.choice(CATEGORIES[:2]),
            "installment_raw": rng.choice(("Única", "Única", "1/3", "2/20")),
            "usd_raw": rng.choice(("0", "0", "0", "2.00")),
            "brl_raw": rng.choice(("10.00", "10,0", "-10.00", "0", "2500.00")),
        }
        for field, values in EDGE_CASE_FIELDS.items():
            if rng.random() < 0.1:
                fields[field] = rng.choice((*values, *values, *BLANKS))
        lines.append(
            line(
                source_file=file_name, received_at=received_at, **fields, **extra_fields
            )
        )
    return add_line_numbers(lines)


def _generate_reissued_lines(rng: Random, file_names: list[str]) -> list[dict]:
    lines = [
        row
        for name in file_names
        for revision in rng.sample((2, 3, 5), rng.choice((1, 2)))
        for row in _generate_statement_lines(rng, name, revision=revision)
    ]
    lines += add_line_numbers(
        [line(source_file=file_names[0], revision=9, card_raw="12345")]
    )
    lines += rng.sample(lines, 30)
    return rng.sample(lines, len(lines))


def _generate_statement_files(rng: Random) -> list[dict]:
    def format_field(value: str | None) -> str:
        needs_quotes = value and ('"' in value or ";" in value or rng.random() < 0.1)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    def generate_csv(fields=RAW_FIELDS, ending: str = "\r\n") -> str:
        records = [RAW_HEADERS, *_generate_statement_lines(rng, "")]
        return ending.join(
            ";".join(format_field(row.get(name)) for name in fields) for row in records
        )

    contents = {
        **{name: generate_csv().encode() for name in IRREGULAR_NAMES},
        statement_file_name(1): generate_csv(ending="\n").encode("utf-8-sig"),
        statement_file_name(2): generate_csv(
            RAW_FIELDS[::-1], ending="\r\n\r\n"
        ).encode(),
        statement_file_name(3): b"\n"
        + generate_csv(RAW_FIELDS[:3] + RAW_FIELDS[5:]).encode(),
        statement_file_name(4): generate_csv(("unknown", *RAW_FIELDS)).encode(),
        statement_file_name(5): generate_csv().encode("latin-1", "replace"),
        statement_file_name(6): csv_file(
            csv_line() + ";", "17/02/2024;A", HEADER, " ", ";;;"
        )
        + csv_line().encode("latin-1"),
        statement_file_name(7): csv_file(),
        statement_file_name(8): b"",
        statement_file_name(9): b"\xef\xbb\xbf\r\n",
        statement_file_name(10).lower(): csv_file(csv_line()),
        statement_file_name(10) + ".tmp": csv_file(csv_line()),
    }
    return [
        {"file_name": name, "received_at": datetime(2024, 3, 1), "content": content}
        for name, content in contents.items()
    ]


def _generate_warehouse_tables(
    rng: Random, already_loaded: str
) -> dict[str, list[dict]]:
    transactions = [_generate_transaction(rng) for _ in range(1500)]
    transactions += [transactions[0]] * 60
    # A subscription with one price increase, followed by two concurrent subscriptions.
    months_by_price = {
        "9.90": range(1, 4),
        "12.90": range(4, 7),
        "14.90": range(7, 10),
        "5": range(7, 11),
    }
    transactions += [
        transaction(
            price, merchant="REVISTA MENSAL", purchase_date=date(2023, month, 5)
        )
        for price, months in months_by_price.items()
        for month in months
    ]
    transactions += [
        transaction("9999999999.99", installment_no=1, installment_count=2**31 - 1),
        transaction(
            "-9999999999.99", amount_usd=Decimal("9999999999.99"), fx_rate=Decimal(9999)
        ),
        transaction(holder="H" * 101, card_last4="12345", installment_label="x" * 21),
        transaction(source_file=already_loaded, purchase_date=date(2024, 2, 17)),
        transaction("-5.00", holder="", installment_label=""),
    ]
    tables = make_warehouse_tables(transactions)
    facts = tables["dw_transactions"]
    for fact, txn_id in zip(facts, rng.sample(range(-(10**12), 10**15), len(facts))):
        fact["txn_id"] = txn_id

    # Duplicate each dimension's first row under a new surrogate key, and give some facts
    # null or orphaned foreign keys.
    key_columns = ("date_id", "card_id", "category_id", "merchant_id")
    for dim_rows, key_column in zip(tables.values(), key_columns):
        dim_rows.append({**dim_rows[0], key_column: 10**10})
        for fact in facts:
            if fact[key_column] == 1 and rng.random() < 0.3:
                fact[key_column] = 10**10
            elif rng.random() < 0.04:
                fact[key_column] = rng.choice((None, -1, 9999))
    return tables


def _generate_transaction(rng: Random) -> dict:
    purchase_date = date(2022, 9, 1) + timedelta(
        days=rng.choice((7, 8)) * rng.randrange(57)
    )
    due_date = purchase_date + timedelta(days=30)
    installment_count = rng.choice((1, 1, 1, 1, 3, 3, 0, None))
    amounts = (
        "10.00",
        "10.00",
        "10.00",
        "-10.00",
        "-10.00",
        "0.00",
        "0.01",
        "25.55",
        "12000.00",
    )
    is_foreign = rng.random() < 0.15
    has_regular_name = rng.random() < 0.95
    return transaction(
        rng.choice(
            (*amounts, f"{rng.uniform(-20, 40):.2f}", f"{rng.uniform(1, 9):.2f}")
        ),
        purchase_date=purchase_date,
        holder=rng.choice((HOLDERS[0], HOLDERS[0], *HOLDERS[:4])),
        card_last4=rng.choice(("0042", "0042", "0042", "42")),
        category=rng.choice(CATEGORIES),
        merchant=rng.choice((rng.choice(MERCHANTS), MERCHANTS[0], BILL_PAYMENT)),
        amount_usd=Decimal(rng.choice(("2.00", "1.99")) if is_foreign else 0),
        fx_rate=Decimal(
            rng.choice(("5.0", "5.0101", "5.0149", "0")) if is_foreign else 0
        ),
        installment_label=rng.choice(("Única", "1/3", "01/3")),
        installment_no=rng.choice((1, 1, 2, 3, 5, 0, None)),
        installment_count=installment_count,
        source_file=(
            statement_file_name(due_date.month, rng.randint(1, 4), due_date.year)
            if has_regular_name
            else rng.choice(IRREGULAR_NAMES)
        ),
    )
