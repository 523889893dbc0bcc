import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardmart.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from cardmart.llm.suffix_array import find_occurrences
from cardmart.llm.tables import SENTENCE_PIECE_FILE, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(SENTENCE_PIECE_FILE))


@settings(deadline=None)
@given(st.lists(st.text("aab", max_size=30), min_size=1, max_size=6))
def test_suffix_array_finds_all_occurrences(parts):
    text = b"".join(part.encode() + b"\xff" for part in parts * 2)
    patterns = sorted(
        {part[start:][:20] for part in parts for start in range(len(part))} | {"ab"}
    )
    pattern_matrix = np.array(
        [list(pattern.encode().ljust(20)) for pattern in patterns], np.uint8
    )
    matches = find_occurrences(
        np.frombuffer(text, np.uint8), pattern_matrix, np.array([*map(len, patterns)])
    )
    assert sorted(zip(*matches)) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text.startswith(pattern.encode(), start)
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(1)
    random_texts = [
        library.decode(rng.choices(range(259, 32000), k=60)) for _ in range(400)
    ]
    random_texts += [text.replace(" ", "") for text in random_texts]
    character_runs = [
        character * length for character in " -=.a" for length in range(1, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        *character_runs,
        generate_text(1, 30_000),
    ]
    actual = decode_ids(encode_texts(documents(spark, texts), model), model).collect()
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row.doc_id]
        assert row.ids == (None if text is None else library.encode(text))
        assert row.text == (text and text.replace("\u2581", " "))


def test_verify_flags_text_that_does_not_round_trip(spark, model):
    verified = encode_texts(
        documents(spark, EDGE_CASE_TEXTS), model, verify=True
    ).collect()
    assert [row.round_trip for row in verified] == [
        "\u2581" not in str(text) for text in EDGE_CASE_TEXTS
    ]


def test_decode_handles_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello world")
    valid_sequences = [
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [3 + 0xC3],
        [3 + 0x20, *hello_ids],
        [1, 2],
    ]
    sequences = [*valid_sequences, None, [5, None], [-1], [32000]]
    decoded_df = decode_ids(
        spark.createDataFrame([(ids,) for ids in sequences], "ids array<int>"), model
    )
    expected = [library.decode(ids) if ids else "" for ids in valid_sequences] + [
        None
    ] * 4
    assert [row.text for row in decoded_df.collect()] == expected


def test_encode_preserves_other_columns_and_handles_empty_input(spark, model):
    input_df = documents(spark, ["a"]).withColumns(
        {"ids": F.lit(7), "_0": F.lit(8), "a.b": F.lit(9)}
    )
    assert encode_texts(input_df, model).collect() == [(0, "xx", 8, 9, [264])]
    assert encode_texts(input_df.limit(0), model).collect() == []
