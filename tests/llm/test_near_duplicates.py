import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cardmart.llm.prob_minhash import Shingles
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    split_words,
)


def shingles_of(text) -> Counter:
    words = [word.lower() for word in split_words(text)]
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n_shared
        / sum(
            count * max(xj / xi, yj / yi)
            for (xj, yj), count in weight_pair_counts.items()
        )
        for (xi, yi), n_shared in weight_pair_counts.items()
        if xi and yi
    )


def classes_by_brute_force(texts) -> list[int]:
    shingles, class_ids = [*map(shingles_of, texts)], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9:
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def test_similarities_are_exact_and_sketches_approximate_them():
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("ab", [1, 1 + n % 4], k=8 + 25 * n)) for n in range(14)
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    sketches = shingles.sketches(4096)
    for i, text in enumerate(texts):
        expected = [
            probability_jaccard(shingles_of(text), shingles_of(other))
            for other in texts
        ]
        assert shingles.similarities(i, np.arange(len(texts))) == pytest.approx(
            expected
        )
        assert (sketches == sketches[i]).mean(axis=1) == pytest.approx(
            expected, abs=0.035
        )
    assert (Shingles.of(pa.array(texts[3:4]), 5).sketches(4096) == sketches[3]).all()


@pytest.mark.parametrize("block_bytes", [2 << 20, 8 << 10])
def test_duplicate_classes_match_brute_force(spark, many_partitions, block_bytes):
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 20_000)
    mutation_chain = [generate_text(3, 100)]
    for step in range(25):
        mutation_chain.append(mutate_text(mutation_chain[-1], step, 2))
    variants = [mutate_text(base_text, seed, 1 + seed % 4) for seed in range(70)]
    shared_prefix_texts = [
        f"{generate_text(4, 90)} {generate_text(seed, 14)}" for seed in range(10, 30)
    ]
    borderline_texts = [
        generate_text(5, 44),
        generate_text(5, 54),
        generate_text(6, 43),
        generate_text(6, 54),
    ]
    texts = [
        *variants,
        *EDGE_CASE_TEXTS,
        *[base_text] * 40,
        base_text.upper(),
        *mutation_chain,
        *shared_prefix_texts,
    ]
    texts += [*borderline_texts, "echo " * 9]

    expected = classes_by_brute_force(texts)
    expected += [len(texts)] * 2 + [len(texts) + 2]
    texts += [
        long_text,
        mutate_text(long_text, 0, 200),
        f"{long_text} {generate_text(7, 8_000)}",
    ]
    actual_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_bytes=block_bytes)
    )
    assert rows(actual_df) == [
        (i, class_id, expected.count(class_id)) for i, class_id in enumerate(expected)
    ]


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    records = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    input_df = spark.createDataFrame(
        [(*row, None) for row in records], DOCUMENTS_SCHEMA
    )
    input_df = input_df.withColumns(
        {name: F.lit(0) for name in ("key", "document", "sketch", "node")}
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [records[0], *records[3:6]]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
