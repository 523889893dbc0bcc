import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmart.llm import toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rude,
)


def generate_non_toxic_text(seed: int) -> str:
    return generate_text(seed, 20 + seed % 380)


@pytest.fixture(scope="module")
def model(spark):
    unlabelled = [
        rude(seed) if seed % 5 == 0 else generate_non_toxic_text(seed)
        for seed in range(100, 700)
    ]
    positives_df = documents(spark, [*map(rude, range(60))])
    return toxicity.train_toxicity_model(
        positives_df, documents(spark, [*unlabelled, None]), 0.2, 500
    )


def test_generalizes_to_unseen_texts_and_inflections(spark, model):
    texts = [
        rude(seed, "ish") if seed % 2 else generate_non_toxic_text(seed)
        for seed in range(1000, 1200)
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, texts), model)
    assert [row.doc_id for row in filtered_df.collect()] == list(range(0, 200, 2))


def test_long_text_is_not_truncated(spark, model):
    texts = [generate_text(1, 30_000), generate_text(1, 30_000) + " snarfo" * 300]
    scored = toxicity.score_toxicity(documents(spark, texts), model).collect()
    assert scored[0].score < 0.5 < scored[1].score


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    # The toxic words are synthetic.
    passage = " ".join(f"snarfo {generate_text(n, 10)} grubba" for n in range(3))
    words = generate_text(1, 30_000).split()
    texts = [
        " ".join([*words[:offset], passage, *words[offset:]])
        for offset in (0, 14_990, 30_000)
    ]
    scored = toxicity.score_toxicity(
        documents(spark, [passage, *texts]), model
    ).collect()
    assert all(row.score > 0.5 for row in scored)


def test_isolated_toxic_words_do_not_combine_within_or_across_texts(spark, model):
    input_df = documents(
        spark, [f"snarfo {generate_text(1, 30_000)} snarfo"] * 3
    ).coalesce(1)
    (score,) = {row.score for row in toxicity.score_toxicity(input_df, model).collect()}
    assert score < 0.5


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, model):
    input_df = spark.createDataFrame(
        [(None, text, None) for text in EDGE_CASE_TEXTS * 2], DOCUMENTS_SCHEMA
    )
    input_df = input_df.withColumn("score", F.lit("other"))
    assert toxicity.drop_toxic(input_df, model).collect() == input_df.collect()
    assert all(
        0 < row.score < 0.5
        for row in toxicity.score_toxicity(input_df, model).collect()
    )
    assert toxicity.score_toxicity(input_df.limit(0), model).collect() == []


def test_scores_equal_prior_without_positive_examples(spark):
    documents_df = documents(spark, [rude(0), None])
    model = toxicity.train_toxicity_model(documents(spark, []), documents_df, prior=0.1)
    scores = [
        row.score for row in toxicity.score_toxicity(documents_df, model).collect()
    ]
    assert scores == pytest.approx([0.1, 0.1])


def test_non_toxic_risk_stays_non_negative():
    # One unique feature per example encourages overfitting to the labelled positives.
    indices = np.arange(100)
    is_toxic = np.arange(100) < 20
    examples = toxicity.Examples(indices, indices, np.ones(100), is_toxic)
    weights, bias = toxicity.fit_non_negative(examples, 100, prior=0.3, sparsity=0)
    losses = np.logaddexp(0, bias + weights)
    assert losses[~is_toxic].mean() - 0.3 * losses[is_toxic].mean() > -0.1
