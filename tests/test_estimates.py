"""Compare estimates with exact results, using enough rows to make the sketches approximate."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from cardmart.analytics import estimates
from tests.building import make_dataframe, make_star, transaction


@pytest.fixture(scope="module")
def transactions():
    rng = Random(17)
    dates = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 2, 1)]
    typical_transactions = [
        transaction(
            f"{rng.lognormvariate(4, 1) - 5:.2f}",
            purchase_date=rng.choice(dates),
            card_id=rng.choice((1, rng.randrange(10**12))),
            merchant_id=rng.choice((None, rng.randrange(300))),
        )
        for _ in range(40_000)
    ]
    outlier = transaction(
        "9999999999.99", purchase_date=date(2021, 1, 1), card_id=None, merchant_id=1
    )
    return [*typical_transactions, outlier]


@pytest.fixture(scope="module")
def star(spark, transactions):
    return make_star(
        spark, [*transactions, transaction(date_id=None), transaction(date_id=99)]
    )


def test_active_counts_are_within_five_percent(star, transactions):
    rows_by_period = defaultdict(list)
    for row in transactions:
        for period in (
            f"{row['purchase_date']:%Y-%m}",
            f"{row['purchase_date']:%Y}",
            "all",
        ):
            rows_by_period[period].append(row)

    actual = estimates.active_counts(estimates.monthly_sketches(star)).collect()
    assert {row.period: row.n for row in actual} == {
        name: len(rows_by_period[name]) for name in rows_by_period
    }
    for row in actual:
        for estimate, column in (
            (row.cards, "card_id"),
            (row.merchants, "merchant_id"),
        ):
            exact_count = len(
                {fact[column] for fact in rows_by_period[row.period]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_quantiles_are_observed_amounts_within_rank_tolerance(star, transactions):
    amounts_by_year = defaultdict(list)
    for row in transactions:
        if row["amount_brl"] > 0:
            amounts_by_year[row["purchase_date"].year].append(row["amount_brl"])

    actual = estimates.ticket_quantiles(star).collect()
    assert {row.year: row.n for row in actual} == {
        year: len(amounts_by_year[year]) for year in amounts_by_year
    }
    for row in actual:
        for name, probability in estimates.QUANTILES.items():
            assert any(
                amount == row[name]
                and abs(rank - probability * row.n) <= 1 + 0.001 * row.n
                for rank, amount in enumerate(sorted(amounts_by_year[row.year]), 1)
            )


def test_frequent_merchants_includes_heavy_hitters_and_excludes_rare_merchants(spark):
    counts = Counter({"GRANDE": 33_000, "NO LIMITE": 500, "QUASE": 399})
    counts.update(f"LOJA {i}" for i in range(100_000 - counts.total()))
    names = Random(19).sample(list(counts.elements()), 100_000)
    lines_df = make_dataframe(
        spark, "merchant string", [{"merchant": name} for name in names]
    ).repartition(3)

    actual = estimates.frequent_merchants(lines_df).collect()
    assert {row.merchant for row in actual} == {"GRANDE", "NO LIMITE"}
    assert all(
        row.n_all == 100_000 and abs(row.n - counts[row.merchant]) <= 100
        for row in actual
    )
