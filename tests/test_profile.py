"""Compare the warehouse profile with a pure Python reference implementation."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardmart.audits.queries import profile_warehouse
from cardmart.sources.tables import WAREHOUSE_TABLES, table_path
from tests.comparing import sort_rows, rows


def profile(values: list) -> tuple:
    counts = Counter(value for value in values if value is not None)
    count_stats = len(values), len(values) - counts.total(), len(counts)
    if not counts:
        return *count_stats, None, None, None, 0
    mode = min(counts, key=lambda value: (-counts[value], value))
    return *count_stats, str(min(counts)), str(max(counts)), str(mode), counts[mode]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_every_column_is_profiled(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows(profile_warehouse(spark, data_dir)) == sort_rows(
        (table, column, *profile(values))
        for table in WAREHOUSE_TABLES.values()
        for column, values in pq.read_table(table_path(data_dir, table))
        .to_pydict()
        .items()
    )
