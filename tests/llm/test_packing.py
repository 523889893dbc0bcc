import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardmart.llm.byte_bpe import BytePairEncoder, BytePairModel
from cardmart.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from cardmart.llm.tables import BYTE_BPE_FILE, tokenizer_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text


def pack(df, **kwargs):
    return pack_documents(df, tokenizer_path(BYTE_BPE_FILE), **kwargs)


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_is_lossless_and_fills_sequences(spark, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    pieces_df = pack(documents(spark, texts), sequence_length=64)

    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.offset == sequence_lengths[piece.sequence_id]
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece)
        sequence_lengths[piece.sequence_id] += piece.length
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [0]
    assert all(
        sequence_lengths[sequence_id] == 64
        for sequence_id in range(len(sequence_lengths) - 1)
    )

    sequences = assemble_sequences(pieces_df, 64).orderBy("sequence_id").collect()
    token_stream = [token for ids in tokens_by_doc.values() for token in ids]
    padding = [0] * (-len(token_stream) % 64)
    assert [
        token for row in sequences for token in unpack_token_ids(row)
    ] == token_stream + padding


def test_bpe_encoder_matches_reference_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    rng = random.Random(3)
    texts = [
        tokenizer.decode(rng.choices(range(50_257), k=50), False) for _ in range(2000)
    ]
    texts += [re.sub(r" (\S*) (\S*) ", r" \1\2", text) for text in texts]
    texts += [
        "a {0} a{0}a 1{0}1 .{0}. {0}{0} ".format(chr(code_point))
        for code_point in range(0x3100)
    ]
    encoder = BytePairEncoder(BytePairModel.load(tokenizer_path(BYTE_BPE_FILE)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [encoder.encode(pa.array(texts)).to_pylist() for _ in range(2)] == [
        expected
    ] * 2


def test_packing_clusters_documents_by_topic(spark):
    topics = [
        ["cat ", "dog ", "pet "],
        ["sum ", "two ", "add "],
        ["sea ", "ship ", "port "],
    ]
    texts = [generate_text(seed, 150, topics[seed % 3]) for seed in range(90)]
    first_pieces_df = (
        pack(documents(spark, texts))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    topic_order = [row.doc_id % 3 for row in first_pieces_df.collect()]
    assert sum(previous != current for previous, current in pairwise(topic_order)) <= 12


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    input_df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (None, "a", None)], DOCUMENTS_SCHEMA
    )
    input_df = input_df.withColumns(
        {name: F.lit("other") for name in ("ids", "row", "end", "curve_key")}
    )
    pieces = pack(input_df, end_id=70_000).orderBy("offset").collect()
    assert [(row.doc_id, row.offset, row.doc_tokens) for row in pieces] == [
        (None, 0, 2),
        (1, 2, 2),
        (1, 4, 2),
    ]
    assert unpack_token_ids(pieces[0]) == [64, 70_000]
    assert pack(input_df.limit(0)).count() == 0


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(documents(spark, []), tokenizer_path("word_bpe_49k.json"))
