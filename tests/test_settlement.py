"""Test credit allocation and refund matching across partitions against reference FIFO queues."""

from collections import deque, namedtuple
from datetime import date
from random import Random

import pytest

from cardmart.billing.settlement import allocate_credits, match_refunds
from cardmart.model import BILL_PAYMENT
from tests.building import make_star, statement_file_name, transaction
from tests.comparing import sort_rows, rows

pytestmark = pytest.mark.usefixtures("many_partitions")

Entry = namedtuple("Entry", "day txn_id merchant amount")


def settle(account, transactions):
    """Allocate credits to debits in FIFO order from one account's ``(due date, id, amount)`` rows."""
    debits, credits = (
        deque(
            [due_date, txn_id, sign * amount]
            for due_date, txn_id, amount in transactions
            if sign * amount > 0
        )
        for sign in (1, -1)
    )
    while debits and credits:
        (debit_date, debit_id, owed), (credit_date, credit_id, available) = (
            debits[0],
            credits[0],
        )
        yield account, debit_id, credit_id, min(owed, available), (
            credit_date - debit_date
        ).days
        for queue in (debits, credits):
            queue[0][2] -= min(owed, available)
            if queue[0][2] == 0:
                queue.popleft()
    yield from ((account, debit_id, None, owed, None) for _, debit_id, owed in debits)
    yield from (
        (account, None, credit_id, available, None)
        for _, credit_id, available in credits
    )


def test_credits_settle_the_oldest_debits_first(spark):
    rng = Random(11)
    entries = [
        (rng.choice((1, rng.randrange(2, 60))), rng.randint(1, 6), rng.randint(-4, 4))
        for _ in range(400)
    ]
    facts_df = make_star(
        spark,
        [
            transaction(amount, source_file=statement_file_name(month, account))
            for account, month, amount in entries
        ],
    ).facts

    expected = []
    for account in range(60):
        transactions = sorted(
            (date(2024, month, 10), txn_id, amount)
            for txn_id, (txn_account, month, amount) in enumerate(entries, 1)
            if txn_account == account
        )
        expected += settle(f"{account:010d}", transactions)
    assert rows(allocate_credits(facts_df)) == sort_rows(expected)


def test_each_refund_matches_the_earliest_unmatched_debit(spark):
    rng = Random(13)
    merchants = ("LOJA AZUL",) * 20 + (BILL_PAYMENT, *(f"LOJA {i}" for i in range(20)))
    entries = [
        Entry(date(2023, 5, rng.randint(1, 9)), txn_id, name, rng.randint(-2, 2))
        for txn_id, name in enumerate(rng.choices(merchants, k=500), 1)
    ]
    star = make_star(
        spark,
        [
            transaction(amount, purchase_date=day, merchant=name)
            for day, _, name, amount in entries
        ],
    )

    expected = []
    unmatched_debits = sorted(entry for entry in entries if entry.amount > 0)
    for refund in sorted(entries):
        if refund.amount >= 0 or refund.merchant == BILL_PAYMENT:
            continue
        for debit in unmatched_debits:
            is_reversal = (debit.merchant, debit.amount) == (
                refund.merchant,
                -refund.amount,
            )
            if is_reversal and debit.day <= refund.day:
                unmatched_debits.remove(debit)
                expected.append(
                    (refund.txn_id, debit.txn_id, (refund.day - debit.day).days)
                )
                break
        else:
            expected.append((refund.txn_id, None, None))
    matches_df = match_refunds(star).select("refund_txn_id", "debit_txn_id", "days")
    assert rows(matches_df) == sort_rows(expected)
