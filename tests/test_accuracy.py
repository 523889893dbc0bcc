"""Accuracy thresholds for the models and approximate queries on realistic data."""

import os
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmart.analytics.estimates import QUANTILES
from cardmart.catalog import all_queries, sql_definitions
from cardmart.matching.brands import resolve_merchant_brands
from cardmart.matching.spellings import merchant_groups
from cardmart.models.queries import TRAINING_CUTOFF
from cardmart.models.suspicion import detect_suspicious_activity
from cardmart.operators.joins import union_by_name
from cardmart.sources.tables import read_star, table_path
from tests.comparing import connect

DEBITS = "(FROM dw_transactions WHERE amount_brl > 0)"


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def run(spark, data_dir):
    return lambda name: all_queries()[name](spark, data_dir).collect()


@pytest.fixture
def exact(data_dir):
    conn = connect(data_dir)
    for name in ("card_authorizations", "charge_disputes", "merchant_receipts"):
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return lambda sql: conn.execute(sql).fetchall()


@pytest.fixture
def star_with_feed(spark, data_dir):
    """Return the star schema with authorizations appended as facts, using txn_id = -auth_id."""
    star = read_star(spark, data_dir)
    new_merchants_df = spark.read.parquet(table_path(data_dir, "new_merchants"))
    auth_df = spark.read.parquet(table_path(data_dir, "card_authorizations"))
    auth_date = F.col("authorized_at").cast("date")
    auth_df = auth_df.withColumns(
        {"txn_id": -F.col("auth_id"), "date_id": -F.unix_date(auth_date)}
    )
    dates_df = auth_df.select("date_id", auth_date.alias("purchase_date")).distinct()
    return replace(
        star,
        dates=union_by_name([star.dates, dates_df]),
        merchants=union_by_name([star.merchants, new_merchants_df]),
        facts=union_by_name([star.facts, auth_df]),
    )


def test_resolved_brands_match_receipt_tax_ids(star_with_feed, exact):
    tax_ids = dict(
        exact(
            "SELECT merchant_id, min(tax_id) FROM merchant_receipts "
            "GROUP BY merchant_id HAVING count(DISTINCT tax_id) = 1"
        )
    )

    def compute_pairwise_precision_recall(groups):
        labels = [
            (group, tax_ids[merchant])
            for merchant, group in groups
            if merchant in tax_ids
        ]
        true_positives, predicted_pairs, true_pairs = (
            sum(comb(n, 2) for n in Counter(keys).values())
            for keys in (labels, *zip(*labels))
        )
        return true_positives / predicted_pairs, true_positives / true_pairs

    brands_df = resolve_merchant_brands(star_with_feed).select(
        "merchant_id", "brand_id"
    )
    spelling_groups_df = merchant_groups(star_with_feed).select(
        "merchant_id", "group_id"
    )
    precision, recall = compute_pairwise_precision_recall(brands_df.collect())
    _, baseline_recall = compute_pairwise_precision_recall(spelling_groups_df.collect())
    assert precision >= 0.9 and recall >= 2 * baseline_recall


def test_flagged_purchases_have_at_least_10x_fraud_lift(star_with_feed, exact):
    is_fraud = dict(
        exact(
            "SELECT -auth_id, coalesce(bool_or(reason = 'fraude'), false) FROM card_authorizations "
            "LEFT JOIN charge_disputes USING (auth_id) GROUP BY auth_id"
        )
    )
    flagged = detect_suspicious_activity(star_with_feed).filter("txn_id < 0").collect()
    assert np.mean([is_fraud[row.txn_id] for row in flagged]) >= 10 * np.mean(
        [*is_fraud.values()]
    )


def test_forecast_beats_prior_year_mean_baseline(run):
    forecasts = run("forecast_category_spend")
    forecast_error, baseline_error = (
        sum(abs(row[name] - float(row.actual)) for row in forecasts)
        for name in ("forecast", "baseline")
    )
    assert forecast_error < baseline_error


def test_category_accuracy_beats_majority_class_by_25_points(run):
    predictions = run("predict_merchant_category")
    [(majority_label, _)] = Counter(
        row.label for row in predictions if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in predictions if row.split == "test"]
    gains = [
        (row.label == row.predicted) - (row.label == majority_label)
        for row in test_rows
    ]
    assert np.mean(gains) >= 0.25


def test_card_inactivity_auc_is_at_least_70_percent(run):
    predictions = run("predict_card_inactivity")
    inactive_risks, active_risks = (
        [row.risk for row in predictions if row.inactive == is_inactive]
        for is_inactive in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(inactive_risks, active_risks)).mean() + 1
    ) / 2 >= 0.7


def test_recommendations_beat_popularity_baseline(run, exact):
    train_merchants = defaultdict(set)
    holdout_pairs = set()
    for card, merchant, purchase_date in exact(
        f"SELECT card_id, merchant_id, purchase_date FROM {DEBITS} JOIN dw_dates USING (date_id) "
        "WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL"
    ):
        if purchase_date <= TRAINING_CUTOFF:
            train_merchants[card].add(merchant)
        else:
            holdout_pairs.add((card, merchant))
    card_counts = Counter(
        merchant for merchants in train_merchants.values() for merchant in merchants
    )
    popular = sorted(
        card_counts, key=lambda merchant: (-card_counts[merchant], merchant)
    )[50:]
    baseline_pairs = {
        (card, merchant)
        for card, seen in train_merchants.items()
        for merchant in [
            candidate
            for candidate in popular[: len(seen) + 10]
            if candidate not in seen
        ][:10]
    }
    recommended_pairs = {
        (row.card_id, row.merchant_id) for row in run("recommend_merchants")
    }
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(run, exact):
    actual = sorted(run("card_segments"))
    cards, categories, amounts = zip(
        *exact(
            f"SELECT card_id, category, sum(amount_brl)::DOUBLE FROM {DEBITS} "
            "JOIN dw_categories USING (category_id) WHERE card_id IS NOT NULL GROUP BY ALL"
        )
    )
    row, column = (
        np.unique(keys, return_inverse=True)[1] for keys in (cards, categories)
    )
    profiles = np.zeros((row.max() + 1, column.max() + 1))
    profiles[row, column] = amounts
    profiles /= profiles.sum(axis=1, keepdims=True)

    def compute_squared_distances(segments):
        centroids = [
            profiles[segments == segment].mean(axis=0)
            for segment in np.unique(segments)
        ]
        return ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(
            profiles, 8, replace=False
        )
        segments = None
        squared_distances = ((profiles[:, None] - initial_centroids) ** 2).sum(axis=2)
        while not np.array_equal(
            segments, segments := squared_distances.argmin(axis=1)
        ):
            squared_distances = compute_squared_distances(segments)
        return squared_distances.min(axis=1).sum()

    assert sum(row.distance**2 for row in actual) <= 1.25 * min(
        map(compute_kmeans_inertia, range(10))
    )
    segments = np.array([row.segment for row in actual])
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.9


def test_active_counts_are_within_five_percent(run, exact):
    expected = exact(
        "SELECT period, count(DISTINCT card_id), count(DISTINCT merchant_id) FROM ("
        "SELECT *, unnest([strftime(purchase_date, '%Y-%m'), year::TEXT, 'all']) AS period "
        "FROM dw_transactions JOIN dw_dates USING (date_id)) GROUP BY period ORDER BY period"
    )
    for row, (period, *counts) in zip(
        sorted(run("approx_active_counts")), expected, strict=True
    ):
        assert row.period == period
        assert [row.cards, row.merchants] == pytest.approx(counts, rel=0.05, abs=2)


def test_quantiles_are_within_rank_error_bound(run, exact):
    expected = exact(
        f"SELECT year, quarter, category, list_sort(list(amount_brl)) FROM {DEBITS} "
        "JOIN dw_dates USING (date_id) JOIN dw_categories USING (category_id) GROUP BY ALL"
    )
    actual = run("approx_ticket_quantiles")
    for row, (*_, amounts) in zip(sorted(actual), sorted(expected), strict=True):
        ranks = np.arange(1, len(amounts) + 1)
        for name, quantile in QUANTILES.items():
            assert (
                row[name]
                in np.array(amounts)[abs(ranks - quantile * row.n) <= 1 + 0.001 * row.n]
            )


def test_frequent_merchants_are_within_error_bounds(run, exact):
    clean_sql = sql_definitions()["clean_transactions"]
    counts = Counter(
        dict(exact(f"SELECT merchant, count(*) FROM ({clean_sql}) GROUP BY merchant"))
    )
    actual = run("approx_frequent_merchants")
    total_count = counts.total()
    assert {row.merchant for row in actual} >= {
        name for name in counts if counts[name] >= 0.005 * total_count
    }
    for row in actual:
        assert counts[row.merchant] >= 0.004 * total_count
        assert abs(row.n - counts[row.merchant]) <= 0.001 * total_count


def test_similar_cards_recall_is_at_least_90_percent(run, exact):
    merchant_cards = exact(
        f"SELECT list_sort(list(DISTINCT card_id)) AS cards FROM {DEBITS} "
        "WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL "
        "GROUP BY merchant_id HAVING len(cards) <= 100"
    )
    set_sizes = Counter(card for (cards,) in merchant_cards for card in cards)
    intersection_sizes = Counter(
        pair for (cards,) in merchant_cards for pair in combinations(cards, 2)
    )
    expected = {
        (a, b, n)
        for (a, b), n in intersection_sizes.items()
        if min(set_sizes[a], set_sizes[b]) >= 5
        and 10 * n >= 3 * (set_sizes[a] + set_sizes[b] - n)
    }
    actual = {row[:3] for row in run("approx_similar_cards")}
    assert actual <= expected and len(actual) >= 0.9 * len(expected)
