"""Test report sort order and tie-breaking, which the SQL definitions do not cover."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardmart.plans.reporting import run_reports
from cardmart.reports import standard
from cardmart.sources.tables import read_star
from tests.building import reopen_store, make_star, transaction

SORT_KEYS = {
    "spend_by_card": lambda row: -row["total"],
    "holder_monthly_spend": lambda row: (row["holder"], row["year"], row["month"]),
    "top_categories": lambda row: (-row["total"], row["category"]),
    "monthly_trend": lambda row: (row["year"], row["month"]),
    "holder_comparison": lambda row: -row["total"],
    "top_merchants": lambda row: (-row["total"], row["merchant"]),
    "payment_type_mix": lambda row: -row["total"],
    "installment_distribution": lambda row: (row["installment_count"], -row["n"]),
    "weekday_spend": lambda row: -row["n"],
    "credits_by_holder": lambda row: row["total"],
    "credits_by_category": lambda row: row["total"],
    "foreign_transactions": lambda row: (row["year"], row["month"], row["holder"]),
    "holder_category_rank": lambda row: (row["holder"], row["ranking"]),
    "quarterly_category_spend": lambda row: (
        row["year"],
        row["quarter"],
        -row["total"],
    ),
}


@pytest.mark.usefixtures("many_partitions")
def test_stored_reports_preserve_sort_order_across_files(spark, odd_dir, store):
    run_reports(read_star(spark, odd_dir), store.root)
    for name, sort_key in SORT_KEYS.items():
        [folder] = reopen_store(store).folders(name)
        files = sorted(Path(folder).glob("*.parquet"))
        stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert len(stored_rows) > 1 and stored_rows == sorted(
            stored_rows, key=sort_key
        ), name


@pytest.fixture
def tied(spark):
    totals = {"b": "5", "Z": "5", "a": "5", "top": "9", "last": "1", "credited": "-20"}
    return make_star(
        spark, [transaction(total, category=name) for name, total in totals.items()]
    )


def test_top_categories_breaks_ties_by_name_ascending(tied):
    top_df = standard.top_categories(tied, limit=3)
    assert [row.category for row in top_df.collect()] == ["top", "Z", "a"]


def test_tied_categories_share_a_rank_and_leave_a_gap(tied):
    assert [row.ranking for row in standard.holder_category_rank(tied).collect()] == [
        1,
        2,
        2,
        2,
        5,
    ]
