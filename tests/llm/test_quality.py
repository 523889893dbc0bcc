import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardmart.llm.kneser_ney import compute_perplexities, train_kneser_ney
from cardmart.llm.quality import evaluate_quality, filter_by_quality, text_statistics
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    split_words,
)


def statistics_by_brute_force(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        repeated_lines,
        len(repeated_positions),
    )


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for level in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            for freq in (1, 2, 3):
                self.discounts[level, freq] = freq / 2
                if count_of_counts[freq] and count_of_counts[1] + count_of_counts[2]:
                    scale = count_of_counts[1] / (
                        count_of_counts[1] + 2 * count_of_counts[2]
                    )
                    estimate = (
                        freq
                        - (freq + 1)
                        * scale
                        * count_of_counts[freq + 1]
                        / count_of_counts[freq]
                    )
                    if 0 < estimate < freq:
                        self.discounts[level, freq] = estimate
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [
            padded[end - self.order : end] for end in range(self.order, len(padded) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        counts = self.after[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discounts = Counter(
            {byte: self.discounts[len(ngram), min(n, 3)] for byte, n in counts.items()}
        )
        return (
            counts[ngram[-1]]
            - discounts[ngram[-1]]
            + discounts.total() * lower_order_prob
        ) / counts.total()

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        log_likelihood = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(-log_likelihood / ngram_counts.total())


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "é\n", "b ", "#", "\n", " "], k=n))
        for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(0, 30_000),
        "a b c d e a b c d e",
        "a a a a a",
    ]
    actual_df = text_statistics(documents(spark, texts).drop("lang"))
    assert rows(actual_df) == [
        (i, *statistics_by_brute_force(text)) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("order, shard_entries", [(4, 1 << 22), (3, 700)])
def test_perplexities_match_reference_model(spark, order, shard_entries):
    train_texts = {
        "xx": [*EDGE_CASE_TEXTS, *(generate_text(n, 40) for n in range(9))],
        None: ["abc abd", "abc"],
    }
    train_records = [
        (7, text, lang) for lang, texts in train_texts.items() for text in texts
    ]
    model = train_kneser_ney(
        spark.createDataFrame(train_records, DOCUMENTS_SCHEMA), order
    )
    references = {
        lang: ReferenceKneserNey(train_texts.get(lang, []), order)
        for lang in ("xx", None, "new")
    }
    assert sum(
        references["xx"].probability(b"ka" + bytes([b])) for b in range(256)
    ) == pytest.approx(1)

    eval_records = [
        (text, lang)
        for text in [*EDGE_CASE_TEXTS, generate_text(99, 60)]
        for lang in references
    ]
    eval_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(eval_records)], DOCUMENTS_SCHEMA
    )
    actual = rows(
        compute_perplexities(eval_df, model, shard_entries).select(
            "key.doc_id", "perplexity"
        )
    )
    expected = [references[lang].perplexity(text) for text, lang in eval_records]
    assert [perplexity for _, perplexity in actual] == pytest.approx(expected)


def test_applies_perplexity_bounds_per_language(spark):
    letters = list("abcdefghijklmnopqrstuvwxyz")
    records = [(n, generate_text(n, 300), "xx") for n in range(60)]
    records += [(n, generate_text(n, 300, letters), "noisy") for n in range(100, 160)]
    predictable_text = " ".join("z" * length for length in range(1, 200))
    records += [
        (-1, generate_text(1, 300, letters), "xx"),
        (-2, predictable_text, "xx"),
    ]
    records += [
        (-3, generate_text(3, 9), "xx"),
        (-4, generate_text(4, 20) + " " + generate_text(4, 100), "xx"),
    ]
    rejected_df = evaluate_quality(
        spark.createDataFrame(records, DOCUMENTS_SCHEMA)
    ).filter("NOT kept")
    repetitive, too_short, too_low, too_high = rejected_df.orderBy("doc_id").collect()
    assert repetitive.base_failed and too_short.base_failed
    assert not too_low.base_failed and too_low.perplexity < too_low.min_perplexity
    assert not too_high.base_failed and too_high.perplexity > too_high.max_perplexity


def test_rejects_markup_even_when_common(spark):
    texts = [
        generate_text(n, 200).replace(" ", " | " if n % 6 == 0 else " ")
        for n in range(60)
    ]
    filtered_df = filter_by_quality(documents(spark, texts)).select("doc_id")
    assert rows(filtered_df) == [(n,) for n in range(60) if n % 6]


def markup(seed: int) -> str:
    """Generate low-quality text made of pipe-separated words."""
    return generate_text(seed, 200).replace(" ", " | ")


def test_duplicates_do_not_affect_perplexities_or_bounds(spark):
    texts = [*(generate_text(n, 200) for n in range(54)), *map(markup, range(54, 60))]
    columns = "doc_id", "kept", "perplexity", "min_perplexity", "max_perplexity"
    baseline, with_duplicates = (
        [
            row[1:]
            for row in rows(evaluate_quality(documents(spark, corpus)).select(*columns))
        ]
        for corpus in (texts, texts + texts[:1] * 60 + texts[-1:] * 60)
    )
    assert [kept for kept, *_ in baseline] == [True] * 54 + [False] * 6
    assert with_duplicates == [
        pytest.approx(row) for row in baseline + baseline[:1] * 60 + baseline[-1:] * 60
    ]


def test_low_quality_near_duplicates_do_not_skew_filter(spark):
    texts = [
        *(generate_text(n, 200) for n in range(60)),
        *(mutate_text(markup(60), n, 1) for n in range(120)),
    ]
    assert rows(filter_by_quality(documents(spark, texts)).select("doc_id")) == [
        (n,) for n in range(60)
    ]


def test_model_does_not_overfit_to_near_duplicate_prose(spark):
    texts = [*(generate_text(n, 200) for n in range(60)), *map(markup, range(60, 66))]
    texts += [mutate_text(texts[0], n, 1) for n in range(600)]
    rejected_df = (
        evaluate_quality(documents(spark, texts)).filter("NOT kept").select("doc_id")
    )
    assert rows(rejected_df) == [(n,) for n in range(60, 66)]


def test_low_quality_quartile_does_not_widen_perplexity_bounds(spark):
    texts = [*(generate_text(n, 200) for n in range(60)), *map(markup, range(60, 90))]
    assert rows(filter_by_quality(documents(spark, texts)).select("doc_id")) == [
        (n,) for n in range(60)
    ]


def test_filter_preserves_duplicates_null_keys_and_all_columns(spark):
    valid_records = [(1, generate_text(1, 99), "xx")] * 2 + [
        (None, generate_text(2, 99), None),
        (3, generate_text(3, 99), "xx"),
    ]
    input_df = spark.createDataFrame(
        [*valid_records, (3, None, "xx"), (None, "short", "yy")], DOCUMENTS_SCHEMA
    )
    input_df = input_df.withColumns(
        {name: F.lit(0) for name in ("key", "document", "kept", "n_words")}
    )
    filtered_df = filter_by_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(valid_records)


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []
