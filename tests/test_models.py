"""Each model must recover a known pattern from synthetic data without leaking holdout data."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from random import Random
from statistics import mean

import numpy as np
import pytest

from cardmart.model import UNCATEGORIZED
from cardmart.models.categories import predict_merchant_category
from cardmart.models.forecast import forecast_category_spend
from cardmart.models.inactivity import predict_card_inactivity
from cardmart.models.recommendations import recommend_merchants
from cardmart.models.segments import card_segments
from cardmart.models.suspicion import detect_suspicious_activity
from tests.building import random_word, make_star, statement_file_name, transaction
from tests.comparing import rows

END_OF_AUGUST = date(2023, 8, 31)
NULL_FOREIGN_KEYS = {
    "date_id": None,
    "card_id": None,
    "category_id": None,
    "merchant_id": None,
}
IGNORED_TRANSACTIONS = [
    transaction("-5"),
    transaction("0"),
    transaction(**NULL_FOREIGN_KEYS),
]


def test_predicts_category_from_merchant_name_keywords(spark):
    rng = Random(37)
    categories = {
        "PADARIA": "Pães",
        "DROGARIA": "Saúde",
        "AUTOPOSTO": "Carro",
        "LIVRARIA": "Livros",
    }
    merchants = []
    for keyword in rng.choices(list(categories), k=200):
        owner = random_word(rng)
        merchants.append(
            (keyword, rng.choice((f"{keyword} {owner}", f"PAG*{owner} {keyword[:6]}")))
        )

    def predict(get_test_label):
        transactions = [
            transaction(
                merchant=name,
                category=categories[keyword] if i % 5 else get_test_label(keyword),
            )
            for i, (keyword, name) in enumerate(merchants, 1)
        ]
        numeric_name_txn = transaction(merchant="123", category=UNCATEGORIZED)
        return predict_merchant_category(
            make_star(spark, [*transactions, numeric_name_txn, *IGNORED_TRANSACTIONS])
        )

    predictions_df = predict(categories.get)
    results = predictions_df.collect()
    assert (
        mean(row.predicted == row.label for row in results if row.split == "test") > 0.9
    )
    assert all(
        row.predicted in categories.values() and 0 < row.confidence <= 1
        for row in results
    )
    assert [row.confidence < 0.5 for row in results if row.split == "unlabeled"] == [
        True,
        True,
    ]
    assert rows(predict(lambda keyword: "Outra").drop("label")) == rows(
        predictions_df.drop("label")
    )


def test_category_prediction_is_null_without_training_data(spark):
    star = make_star(spark, [transaction(category=UNCATEGORIZED)])
    assert rows(predict_merchant_category(star)) == [(1, "unlabeled", None, None, None)]


def test_card_segments_recover_synthetic_clusters(spark):
    spend = np.random.default_rng(41).integers(1, 10, (160, 8)) + 200 * np.tile(
        np.eye(8), (20, 1)
    )
    transactions = [
        transaction(int(amount), card_id=card, category=f"Categoria {category}")
        for (card, category), amount in np.ndenumerate(spend)
    ]
    results = (
        card_segments(make_star(spark, [*transactions, *IGNORED_TRANSACTIONS]))
        .orderBy("card_id")
        .collect()
    )

    assert len({(row.segment, row.top_category) for row in results}) == 8
    assert {row.segment for row in results} == set(range(8))
    profiles = spend / spend.sum(axis=1, keepdims=True)
    centroids = np.tile(profiles.reshape(20, 8, 8).mean(axis=0), (20, 1))
    distances = np.linalg.norm(profiles - centroids, axis=1)
    assert [row.distance for row in results] == pytest.approx(distances)


def test_identical_spend_profiles_share_a_segment(spark):
    star = make_star(
        spark, [transaction(amount, card_id=amount) for amount in (1, 20, 300)]
    )
    assert rows(card_segments(star).select("segment", "distance").distinct()) == [
        (0, 0.0)
    ]


def make_growing_bills(held_out_factor=1):
    return [
        transaction(
            scale * (100 + 10 * month) * (held_out_factor if month >= 15 else 1),
            category=category,
            source_file=statement_file_name(month % 12 + 1, year=2022 + month // 12),
        )
        for month in range(18)
        for category, scale in (("Mercado", 3), ("Viagem", 1))
    ]


def test_forecast_follows_trend_without_holdout_leakage(spark):
    new_category_txn = transaction(
        category="Nova", source_file=statement_file_name(6, year=2023)
    )
    undated_file_txn = transaction(source_file="Fatura_antiga.csv")
    star = make_star(
        spark,
        [
            *make_growing_bills(),
            new_category_txn,
            undated_file_txn,
            *IGNORED_TRANSACTIONS,
        ],
    )
    forecast_df = forecast_category_spend(star)
    results = forecast_df.collect()
    assert len(results) == 6
    assert all(
        row.baseline < row.forecast == pytest.approx(float(row.actual))
        for row in results
    )

    scaled_holdout_df = forecast_category_spend(
        make_star(spark, make_growing_bills(held_out_factor=5))
    )
    assert rows(scaled_holdout_df.drop("actual")) == rows(forecast_df.drop("actual"))


def test_forecast_is_robust_to_a_single_outlier(spark):
    outlier = transaction(
        50_000, category="Mercado", source_file=statement_file_name(1, year=2023)
    )
    results = forecast_category_spend(
        make_star(spark, [*make_growing_bills(), outlier])
    ).collect()
    assert all(
        row.forecast == pytest.approx(float(row.actual), rel=0.15) for row in results
    )


def test_old_history_still_affects_forecast(spark):
    old_txn = transaction(
        10**6, category="Viagem", source_file=statement_file_name(11, year=2019)
    )
    forecasts = [
        rows(
            forecast_category_spend(
                make_star(spark, [*make_growing_bills(), {**old_txn, **overrides}])
            )
        )
        for overrides in ({}, {"category": "Mercado"})
    ]
    assert forecasts[0] != forecasts[1]


def test_forecast_is_flat_with_two_months_of_history(spark):
    star = make_star(
        spark, [transaction(90 * n, source_file=statement_file_name(n)) for n in (1, 2)]
    )
    assert (
        rows(forecast_category_spend(star, 2, hold_out=0).select("forecast"))
        == [(140.0,)] * 2
    )


def test_forecast_without_holdout_predicts_future_months(spark):
    forecast_df = forecast_category_spend(
        make_star(spark, make_growing_bills()), horizon=1, hold_out=0
    )
    assert rows(forecast_df.select("month_start", "forecast")) == [
        (date(2023, 7, 1), 280.0),
        (date(2023, 7, 1), 840.0),
    ]


def test_cards_with_declining_usage_have_higher_inactivity_risk(spark):
    rng = Random(43)
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(334)]
    transactions = []
    for card in range(200):
        churn_date = rng.choice(days[60:270]) if card % 2 else date.max
        for day in days:
            if day <= churn_date and rng.random() < (
                0.3 if (churn_date - day).days > 60 else 0.08
            ):
                transactions.append(transaction(card_id=card, purchase_date=day))

    predictions_df = predict_card_inactivity(
        make_star(spark, [*transactions, *IGNORED_TRANSACTIONS]), END_OF_AUGUST
    )
    results = predictions_df.collect()
    risks = [
        [row.risk for row in results if row.inactive == outcome]
        for outcome in (True, False)
    ]
    assert (
        mean(
            inactive_risk > active_risk
            for inactive_risk, active_risk in product(*risks)
        )
        > 0.85
    )
    retained_cards = {
        row["card_id"] for row in transactions if row["purchase_date"].month >= 10
    }
    assert all(row.inactive == (row.card_id not in retained_cards) for row in results)

    history = [row for row in transactions if row["purchase_date"] <= END_OF_AUGUST]
    history_only_df = predict_card_inactivity(make_star(spark, history), END_OF_AUGUST)
    assert rows(history_only_df.drop("inactive")) == rows(
        predictions_df.drop("inactive")
    )
    short_window_df = predict_card_inactivity(
        make_star(spark, history), END_OF_AUGUST, training_months=2
    )
    assert rows(short_window_df) != rows(history_only_df)


def test_inactivity_risk_falls_back_to_purchase_frequency_without_history(spark):
    visits = [(1, 1), *((2, day) for day in range(1, 30, 4))]
    transactions = [
        transaction(card_id=card, purchase_date=date(2023, 8, day))
        for card, day in visits
    ]
    predictions_df = predict_card_inactivity(
        make_star(spark, transactions), END_OF_AUGUST
    )
    infrequent, frequent = predictions_df.orderBy("card_id").collect()
    assert 0 <= frequent.risk < infrequent.risk <= 1


def test_recommendations_are_unseen_complete_and_mostly_in_cluster(spark):
    rng = Random(47)
    chains = set(range(1000, 1003))
    cluster_merchants = {
        card: range(card % 6 * 20, card % 6 * 20 + 20) for card in range(90)
    }
    visited = {
        card: set(rng.sample(merchants, 8)) | chains
        for card, merchants in cluster_merchants.items()
    }
    candidates = set().union(*visited.values()) - chains
    # Edge cases: one card was used only at chains, another at all but four candidate merchants.
    visited |= {90: chains, 91: candidates - set(sorted(candidates)[:4])}
    transactions = [
        transaction(card_id=card, merchant_id=merchant)
        for card in visited
        for merchant in visited[card]
    ]
    after_cutoff = END_OF_AUGUST + timedelta(1)
    future_txns = [
        transaction(card_id=card, merchant_id=500, purchase_date=after_cutoff)
        for card in (0, 99)
    ]

    star = make_star(spark, [*transactions, *future_txns, *IGNORED_TRANSACTIONS])
    results = (
        recommend_merchants(star, END_OF_AUGUST, well_known=3)
        .orderBy("position")
        .collect()
    )
    assert {row.card_id for row in results} == set(visited)
    for card in visited:
        card_recs = [row for row in results if row.card_id == card]
        assert [row.position for row in card_recs] == list(
            range(1, 5 if card == 91 else 11)
        )
        assert len(
            {row.merchant_id for row in card_recs} & (candidates - visited[card])
        ) == len(card_recs)
        assert all(a.score >= b.score for a, b in zip(card_recs, card_recs[1:]))
    assert (
        mean(
            row.merchant_id in cluster_merchants[row.card_id]
            for row in results
            if row.card_id < 90
        )
        > 0.9
    )


def test_anomalies_are_ranked_by_score_with_reasons(spark):
    rng = Random(53)
    normal_txns = [
        transaction(
            f"{rng.uniform(30, 60):.2f}",
            holder=f"CLIENTE {card}",
            purchase_date=date(2023, 1, 1) + timedelta(3 * visit),
        )
        for card in range(20)
        for visit in range(60)
    ]
    day = date(2023, 3, 2)
    anomalies = {
        "amount": [transaction("900", holder="CLIENTE 1", purchase_date=day)],
        "currency": [transaction("45", holder="CLIENTE 2", amount_usd=Decimal(9))],
        "merchant": [
            transaction("45", holder="CLIENTE 3", merchant="JOIAS", category="Joias")
        ],
        "rhythm": [
            transaction(
                "45", holder="CLIENTE 4", purchase_date=day, merchant=f"LOJA {i}"
            )
            for i in range(5)
        ],
    }
    reasons = [reason for reason in anomalies for _ in anomalies[reason]]
    first_purchase = transaction("45", holder="CLIENTE NOVO")
    star = make_star(
        spark,
        [
            *sum(anomalies.values(), []),
            *normal_txns,
            first_purchase,
            *IGNORED_TRANSACTIONS,
        ],
    )

    results = (
        detect_suspicious_activity(star, min_score=4).orderBy("position").collect()
    )
    assert [row.position for row in results] == list(range(1, len(results) + 1))
    assert all(a.score >= b.score for a, b in zip(results, results[1:]))
    assert sorted((row.txn_id, row.reason) for row in results) == list(
        enumerate(reasons, 1)
    )


def test_installment_plan_is_scored_once_on_first_available_installment(spark):
    def make_installment(amount, number, count, day):
        return transaction(
            amount, installment_no=number, installment_count=count, purchase_date=day
        )

    single_installment = make_installment("900", 3, 6, date(2023, 2, 1))
    installments = [
        make_installment("900", number, 6, date(2023, 4, 2)) for number in (2, 3, 4)
    ]
    fees = [
        make_installment("45", month, 12, date(2023, month, 5))
        for month in range(1, 13)
    ]
    days = (date(2023, 1, 1) + timedelta(offset % 360) for offset in range(1500))
    normal_txns = [transaction(30 + day.day, purchase_date=day) for day in days]
    flagged_df = detect_suspicious_activity(
        make_star(spark, [single_installment, *installments, *fees, *normal_txns])
    )
    assert rows(flagged_df.select("txn_id", "reason")) == [(1, "amount"), (2, "amount")]
