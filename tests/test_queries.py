"""Run every query on sample, edge-case and empty tables, comparing with reference SQL if any."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cardmart.catalog import all_queries, sql_definitions
from cardmart.errors import NoStatementsError
from tests.comparing import assert_matches_sql, physical_plan

QUERIES = all_queries()
DEFINITIONS = sql_definitions()
# The output schema that consumers of each query rely on.
COLUMNS_FILE = Path(__file__).with_name("result_columns.txt")
EXPECTED_COLUMNS = dict(
    entry.split(": ") for entry in COLUMNS_FILE.read_text().splitlines()
)
DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")
MAX_CONCURRENT_QUERIES = 4
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")
# Query -> (SQL definition, columns excluded because they depend on a model or on arrival order).
PARTIAL_SQL_DEFINITIONS = {
    "predict_merchant_category": ("merchant_labels", ["predicted", "confidence"]),
    "card_segments": ("card_top_categories", ["segment", "distance"]),
    "forecast_category_spend": ("held_out_category_spend", ["forecast"]),
    "recommend_merchants": ("recommendation_positions", ["merchant_id", "score"]),
    "predict_card_inactivity": ("card_outcomes", ["risk"]),
}
FILE_BASED_QUERIES = {
    "scan_statements",
    "tag_source_file",
    "load_warehouse",
    "files_to_reports",
}


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark.newSession(), data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
    assert not SLOW_OPERATORS.search(physical_plan(result_df))
    definition, excluded_columns = PARTIAL_SQL_DEFINITIONS.get(name, (name, []))
    if definition in DEFINITIONS:
        assert_matches_sql(
            result_df.drop(*excluded_columns), DEFINITIONS[definition], data_dir
        )
    if name not in DEFINITIONS:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since one small query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (name, folder): pool.submit(check, spark, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query(checks, name, folder):
    if folder == "empty_dir" and name in FILE_BASED_QUERIES:
        assert isinstance(checks[name, folder].exception(), NoStatementsError)
    else:
        checks[name, folder].result()


def test_every_query_has_a_one_line_docstring():
    assert all(
        query.__doc__ and "\n" not in query.__doc__ for query in QUERIES.values()
    )
