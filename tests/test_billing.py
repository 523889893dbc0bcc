"""Test each billing query on small synthetic inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

from cardmart.model import BILL_PAYMENT
from tests.building import line, statement_file_name, transaction

ACCOUNT = "0000000001"


def due_date(month: int) -> date:
    return date(2024, month, 10)


def billed(month: int, amount: str, **overrides) -> dict:
    return transaction(amount, source_file=statement_file_name(month), **overrides)


def make_purchase(
    month: int, day: int, amount: str, usd="0", rate="0", **overrides
) -> dict:
    fx_fields = {"amount_usd": Decimal(usd), "fx_rate": Decimal(rate)}
    return transaction(
        amount, purchase_date=date(2023, month, day), **fx_fields, **overrides
    )


LEDGER = [
    billed(1, "100"),
    billed(1, "-30"),
    billed(2, "50"),
    billed(2, "-40", merchant=BILL_PAYMENT),
    billed(4, "20"),
]
SUBSCRIPTION_CHARGES = [
    make_purchase(month, 5, "10" if month < 4 else "12")
    for month in (1, 2, 2, 3, 4, 5, 6, 8)
]


def test_statement_balances(answer):
    assert answer("statement_balances", LEDGER) == [
        (ACCOUNT, due_date(1), 2, 100, -30, 0, 70, 70),
        (ACCOUNT, due_date(2), 2, 50, 0, -40, 50, 80),
        (ACCOUNT, due_date(4), 1, 20, 0, 0, 20, 100),
    ]


def test_payment_reconciliation(answer):
    assert answer("payment_reconciliation", LEDGER) == [
        (ACCOUNT, due_date(1), 70, 40, 30, "partial"),
        (ACCOUNT, due_date(2), 50, 0, 50, "unpaid"),
        (ACCOUNT, due_date(4), 20, None, None, "open"),
    ]


def test_receivables_aging(answer):
    assert answer("receivables_aging", LEDGER) == [
        (ACCOUNT, due_date(4), 100, 20, 0, 50, 30)
    ]


def test_installment_plans(answer):
    installments = [(2, "10"), (2, "10"), (5, "11"), (9, "99")]
    plan = [
        transaction(amount, installment_no=no, installment_count=8)
        for no, amount in installments
    ]
    assert answer("installment_plans", [*plan, transaction()]) == [
        (1, 1, 1, 8, 3, 31, 2, 5, 2, 1, 33)
    ]


def test_installment_commitments(answer):
    earlier = line(source_file=statement_file_name(2), installment_raw="1/9")
    lines = [
        earlier,
        line(installment_raw="2/4"),
        line(installment_raw="1/2", brl_raw="5"),
        line(),
    ]
    assert answer("installment_commitments", lines=lines) == [
        (ACCOUNT, date(2024, 4, 1), 2, 15),
        (ACCOUNT, date(2024, 5, 1), 1, 10),
    ]


def test_billing_lag_matrix(answer):
    late_line = line(date_raw="31/12/2023", installment_raw="3/4", brl_raw="30")
    assert answer(
        "billing_lag_matrix", lines=[late_line, line(), line(brl_raw="-5")]
    ) == [
        (date(2023, 12, 1), date(2024, 3, 1), 3, 1, 30, 30, 0.75),
        (date(2024, 2, 1), date(2024, 3, 1), 1, 1, 10, 0, 0.25),
    ]


def test_duplicate_charges(answer):
    lines = [
        line(),
        line(brl_raw="9"),
        line(brl_raw=" 10,0"),
        line(),
        line(source_file=statement_file_name(4)),
    ]
    [actual] = answer("duplicate_charges", lines=lines)
    assert (actual[0], *actual[-4:]) == (statement_file_name(3), 3, 1, 4, 20)


def test_repeated_statements(answer):
    amounts = {"Fatura_a.csv": "12", "Fatura_a (1).csv": "21", "Fatura_b.csv": "122"}
    lines = [
        line(source_file=name, brl_raw=brl) for name in amounts for brl in amounts[name]
    ]
    assert answer("repeated_statements", lines=lines) == [
        ("Fatura_a (1).csv", "Fatura_a.csv", 2, 3)
    ]


def test_recurring_charges(answer):
    assert answer("recurring_charges", SUBSCRIPTION_CHARGES) == [
        (1, 1, "BRL", 10, date(2023, 1, 1), date(2023, 3, 1), 3, 4, 40),
        (1, 1, "BRL", 12, date(2023, 4, 1), date(2023, 6, 1), 3, 3, 36),
    ]


def test_subscription_price_changes(answer):
    changes = answer("subscription_price_changes", SUBSCRIPTION_CHARGES)
    assert changes == [(1, 1, "BRL", date(2023, 4, 1), 10, 12, 0.2)]


def test_daily_fx_rates(answer):
    purchases = [
        make_purchase(5, 1, "5", "1", "5"),
        make_purchase(5, 1, "-18", "3", "6"),
        make_purchase(5, 3, "8", "2", "4"),
    ]
    assert answer("daily_fx_rates", purchases) == [
        (date(2023, 5, 1), 2, 4, Decimal("5.75"), date(2023, 5, 1)),
        (date(2023, 5, 2), 0, 0, Decimal("5.75"), date(2023, 5, 1)),
        (date(2023, 5, 3), 1, 2, 4, date(2023, 5, 3)),
    ]


def test_fx_conversion_audit(answer):
    purchases = [make_purchase(5, 1, brl, "10", "5") for brl in ("50.06", "-50.07")]
    purchases.append(make_purchase(5, 1, "7", "1"))
    assert answer("fx_conversion_audit", purchases) == [
        (2, 10, 5, Decimal("-50.07"), 50, Decimal("0.07"), "mismatch"),
        (3, 1, 0, 7, 0, 7, "no_rate"),
    ]


def test_foreign_spend_episodes(answer):
    foreign_purchases = [
        make_purchase(5, day, "10", "2", "5", merchant=f"SHOP {day}")
        for day in (1, 8, 8, 16)
    ]
    assert answer(
        "foreign_spend_episodes", [*foreign_purchases, make_purchase(5, 12, "1")]
    ) == [
        (1, date(2023, 5, 1), date(2023, 5, 8), 3, 2, 6, 30),
        (1, date(2023, 5, 16), date(2023, 5, 16), 1, 1, 2, 10),
    ]
