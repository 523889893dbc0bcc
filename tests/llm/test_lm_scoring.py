import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from cardmart.llm.katz import good_turing_discounts, train_katz
from cardmart.llm.lm_scoring import score_documents
from tests.comparing import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, split_words

END_TOKEN = b"\n"


def tokenize(text) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)] + [END_TOKEN]


def generate_skewed_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(n_words)
    )


class ReferenceKatz:
    """Textbook recursive Katz model that computes backoff weights over the full vocabulary."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        count_of_counts = Counter(
            (len(key), n) for key, counts in self.after.items() for n in counts.values()
        )
        self.taken = [
            good_turing_discounts([count_of_counts[length, n] for n in range(7)])
            for length in range(order)
        ]
        self.distribution = cache(self.distribution)

    def grams(self, text):
        padded = [END_TOKEN] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[start : start + self.order - 1]), word)
            for start, word in enumerate(tokenize(text))
        ]

    def distribution(self, context) -> dict:
        counts = self.after[context]
        lower_order_probs = self.distribution(context[1:]) if context else {None: 1.0}
        discounted = {
            word: n - self.taken[len(context)][min(n, 6)] for word, n in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        unseen_probs = {
            word: prob for word, prob in lower_order_probs.items() if word not in counts
        }
        backoff_weight = (1 - sum(discounted.values()) / total) / sum(
            unseen_probs.values()
        )
        seen_probs = {word: n / total for word, n in discounted.items()}
        return seen_probs | {
            word: backoff_weight * prob for word, prob in unseen_probs.items()
        }

    def figures(self, text) -> tuple:
        counts, tokens = self.after[()], tokenize(text)
        add_one_total = counts.total() + len(counts) + 1
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / add_one_total) for token in tokens),
            sum(
                math.log10(self.distribution(context)[word if word in counts else None])
                for context, word in self.grams(text)
            ),
        )


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts @ count_of_counts == pytest.approx(1000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert good_turing_discounts([0] * 7).tolist() == [0, 0.5, 0.5, 0.5, 0.5, 0.5, 0]


@pytest.mark.parametrize("order, frequent_words", [(2, 1 << 20), (3, 5), (4, 1)])
def test_scores_match_reference_model(spark, many_partitions, order, frequent_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_skewed_text(n, n) for n in range(70)),
        *["always the same"] * 30,
    ]
    eval_texts = [
        *train_texts,
        *(generate_skewed_text(n, 50) for n in range(100, 110)),
        "always the other Echo É é",
    ]
    model = train_katz(documents(spark, train_texts), order, 300, frequent_words)
    actual = rows(score_documents(documents(spark, eval_texts), model, task_tokens=200))

    reference = ReferenceKatz(train_texts, order)
    assert len(actual) == len(eval_texts)
    for doc_id, *metrics in actual:
        assert metrics == pytest.approx(reference.figures(eval_texts[doc_id]), abs=1e-6)


def test_sums_scores_per_id_and_does_not_truncate_long_texts(spark):
    records = [(1, "a b"), (2, "a b"), (2, "a b"), (None, "a b"), (3, "a b " * 100_000)]
    input_df = spark.createDataFrame(
        [(*row, None) for row in records], DOCUMENTS_SCHEMA
    )
    input_df = input_df.withColumns(
        {name: F.lit("other") for name in ("part", "score", "word")}
    )
    null_id_row, single_row, duplicate_row, long_row = rows(
        score_documents(input_df, train_katz(input_df))
    )
    assert null_id_row == (None, *single_row[1:]) and duplicate_row == (
        2,
        *(2 * metric for metric in single_row[1:]),
    )
    assert long_row[1:3] == (200_001, 200_001)


def test_empty_tables(spark):
    model = train_katz(documents(spark, []))
    assert rows(score_documents(documents(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert rows(score_documents(documents(spark, []), model)) == []
