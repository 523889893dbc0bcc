import pytest

from cardmart.llm import sieve
from tests.comparing import physical_plan, rows


@pytest.mark.parametrize("words, most_suspects", [(1 << 22, 301), (1, 3000)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most_suspects):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    df = spark.range(3000).toDF("key")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, df.filter("key % 10 = 0")
    )
    assert rows(candidates_df.union(unmatched_df)) == rows(df)
    assert (
        unmatched_df.filter("key % 10 = 0").isEmpty()
        and candidates_df.count() <= most_suspects
    )
    assert "hashpartitioning" not in physical_plan(unmatched_df)
