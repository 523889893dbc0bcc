"""Test each analytics query on small synthetic inputs against hand-calculated results."""

from datetime import date

from cardmart.functions.money import SINGLE_PAYMENT, PAID_IN_INSTALLMENTS
from tests.building import transaction


def make_purchase(month: int, day: int, amount="10", year=2023, **overrides) -> dict:
    return transaction(amount, purchase_date=date(year, month, day), **overrides)


def month_start(month: int, year: int = 2023) -> date:
    return date(year, month, 1)


def test_spend_cube(answer):
    cube = answer(
        "spend_cube",
        [
            make_purchase(1, 1),
            make_purchase(2, 1, "5", installment_count=2),
            make_purchase(2, 1, "-1"),
        ],
    )
    # Six groups for each of the three rollup levels above month, plus four for each of two months.
    assert len(cube) == 26
    assert {
        (None, None, None, None, None, 2, 15, 1),
        (2023, 1, None, "Transporte", None, 2, 15, 1),
        (2023, None, None, None, SINGLE_PAYMENT, 1, 10, 1),
        (2023, 1, 2, "Transporte", PAID_IN_INSTALLMENTS, 1, 5, 1),
    } <= set(cube)


def test_category_growth(answer):
    months = answer(
        "category_growth",
        [
            make_purchase(1, 9),
            make_purchase(12, 9, "20"),
            make_purchase(1, 9, "30", 2024),
        ],
    )
    assert len(months) == 13
    assert [row[1:] for row in (*months[:2], *months[-2:])] == [
        (month_start(1), 10, 10, None, None),
        (month_start(2), 0, 10, -1.0, None),
        (month_start(12), 20, 30, None, None),
        (month_start(1, 2024), 30, 30, 0.5, 2.0),
    ]


def test_card_rolling_spend(answer):
    first = make_purchase(1, 1, "1", merchant="OUTRA")
    purchases = [
        first,
        make_purchase(1, 7, "2"),
        make_purchase(1, 8, "4"),
        make_purchase(1, 31, "8"),
    ]
    assert [row[2:] for row in answer("card_rolling_spend", purchases)] == [
        (1, 1, 1, 1, 1),
        (2, 3, 3, 2, 2),
        (4, 6, 7, 3, 2),
        (8, 8, 14, 3, 1),
    ]


def test_card_cohort_retention(answer):
    purchases = [
        make_purchase(month, 5, card_id=card)
        for card, month in [(1, 1), (2, 1), (1, 3), (3, 3)]
    ]
    assert answer("card_cohort_retention", purchases) == [
        (month_start(1), 0, 2, 2, 1.0, 20),
        (month_start(1), 2, 2, 1, 0.5, 10),
        (month_start(3), 0, 1, 1, 1.0, 10),
    ]


def test_card_rfm_scores(answer):
    purchases = [(1, 1, "50"), (2, 11, "5"), (2, 4, "5"), (3, 11, "20")]
    scores = answer(
        "card_rfm_scores",
        [make_purchase(1, day, brl, card_id=c) for c, day, brl in purchases],
    )
    assert scores == [
        (1, 10, 1, 50, 1, 1, 4),
        (2, 0, 2, 10, 2, 4, 1),
        (3, 0, 1, 20, 2, 1, 2),
    ]


def test_merchant_pareto(answer):
    spend_by_merchant = {"D": "5", "B": "40", "C": "15", "A": "40"}
    purchases = [
        transaction(spend_by_merchant[name], merchant=name)
        for name in spend_by_merchant
    ]
    assert answer("merchant_pareto", purchases) == [
        ("A", 40, 1, 40, 0.4, "A"),
        ("B", 40, 2, 80, 0.8, "A"),
        ("C", 15, 3, 95, 0.95, "B"),
        ("D", 5, 4, 100, 1.0, "C"),
    ]


def test_merchant_category_history(answer):
    observations = [
        (1, "Bar"),
        (3, "Bar"),
        (3, "Café"),
        (4, "Café"),
        (4, "Café"),
        (4, "Bar"),
    ]
    purchases = [make_purchase(month, 5, category=name) for month, name in observations]
    assert answer("merchant_category_history", purchases) == [
        (1, 1, "Bar", month_start(1), month_start(4), False),
        (1, 2, "Café", month_start(4), None, True),
    ]


def test_unusual_charges(answer):
    # The median is 11 and the median absolute deviation is 1, so 31 scores exactly 20
    # and is not flagged.
    amounts = ["10"] * 10 + ["12"] * 8 + ["31", "32"]
    assert answer("unusual_charges", map(transaction, amounts)) == [
        (20, 1, 32, 11.0, 1.0, 21.0)
    ]


def test_audit_sample(answer):
    sample = answer(
        "audit_sample", map(transaction, ["9999", "1", "-50", "5", "25000"])
    )
    assert [(row[0], *row[2:]) for row in sample] == [
        (2, 1, 10_000, 1),
        (5, 25_000, 35_005, 2),
    ]


def test_frequent_category_sets(answer):
    baskets = ["AB"] * 5 + ["AC"] * 4 + ["A"]
    purchases = [
        transaction(card_id=c, category=name)
        for c, names in enumerate(baskets)
        for name in names
    ]
    assert answer("frequent_category_sets", purchases) == [
        ("A", 1, 10, 1.0),
        ("A | B", 2, 5, 0.5),
        ("B", 1, 5, 0.5),
    ]
