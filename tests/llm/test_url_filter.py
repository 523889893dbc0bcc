import pytest
from pyspark.sql import functions as F

from cardmart.llm.queries import URL_RULES
from cardmart.llm.url_filter import apply_rules, classify_urls, train_url_model
from tests.comparing import physical_plan
from tests.llm.corpus import generate_text

# All URLs here are synthetic.
CASES = {
    "http://A.Example.ORG/es/1?x=/": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/19#top": (
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "x://com/de/?u=http://org/": ("com", "/de/", "com/de/", "block"),
    "http://É.com/fr/\nx": ("É.com", "/fr/\nx", "com/fr/", "allow"),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "http://telecom/de/": ("telecom", "/de/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(spark, seeds):
    def make_example(seed):
        host, path = generate_text(seed, 2).split()
        urls = (
            f"casino-{host}.net/{path}",
            f"{host}.net/pills/{path}",
            *[f"{host}.net/{path}"] * 2,
        )
        return f"https://{urls[seed % 4]}", "block" if seed % 4 < 2 else "allow"

    return spark.createDataFrame(
        [make_example(seed) for seed in seeds], "url string, verdict string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(make_labelled_urls(spark, range(400)), max_examples=300)


def test_applies_longest_matching_rule(spark):
    result_df = apply_rules(
        spark.createDataFrame([(url,) for url in CASES], "url string"), URL_RULES
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == CASES


def test_model_classifies_unseen_urls_by_host_and_path(spark, model):
    holdout_df = make_labelled_urls(spark, range(1000, 1200)).withColumn(
        "truth", F.col("verdict")
    )
    assert (
        classify_urls(holdout_df, URL_RULES, model).filter("verdict = truth").count()
        >= 190
    )


def test_edge_case_urls_are_classified_and_rules_override_model(spark, model):
    urls = [*CASES, None, "http://casino-x.org/pills/", "http://a.net/" + "x" * 50_000]
    input_df = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, host int, features int"
    )
    classified_df = classify_urls(input_df, URL_RULES, model)
    actual = classified_df.collect()
    assert [row.url for row in actual] == urls and {row.features for row in actual} == {
        2
    }
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in actual
    )
    assert actual[-2].block_probability > 0.5 and actual[-2].verdict == "allow"
    assert not any(
        node in physical_plan(classified_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_defaults_to_allow_without_training_examples(spark):
    empty_df = make_labelled_urls(spark, [])
    model = train_url_model(empty_df)
    assert classify_urls(empty_df, URL_RULES, model).count() == 0
    (row,) = classify_urls(make_labelled_urls(spark, [0]), [], model).collect()
    assert (row.verdict, row.block_probability) == ("allow", 0.5)
