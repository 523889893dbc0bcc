import os
from contextlib import ExitStack

import pytest

from cardmart.catalog import all_queries
from cardmart.session import configured, get_session
from cardmart.sources.store import Store
from tests.building import add_line_numbers, make_warehouse_tables, write_tables
from tests.comparing import rows
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC time zone to expose date shifts caused by timestamp conversions.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def many_partitions(configure):
    """Keep small inputs spread across several shuffle partitions to mimic large datasets."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on transactions or raw lines and returns sorted rows."""

    def run_query(name, transactions=(), lines=()):
        tables = {
            **make_warehouse_tables(transactions),
            "statement_lines": add_line_numbers(lines),
        }
        return rows(all_queries()[name](spark, write_tables(tmp_path, tables)))

    return run_query


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
