import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cardmart.llm.batches import slice_batches
from cardmart.llm.blocks import partition_into_blocks, unpack
from cardmart.llm.words import Words
from tests.llm.corpus import split_words


@given(st.lists(st.text("ab\0é \n\t\u00a0", max_size=40), max_size=6))
def test_tokenizes_and_hashes_words_without_collisions(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert words.per_text.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_slice_batches_preserves_rows():
    texts = ["a" * 10, None, "b" * 500, "", "c" * 90, "d"]
    batches = list(
        slice_batches([pa.record_batch({"text": texts})], size=100, row_cost=1)
    )
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


def test_blocks_preserve_row_order():
    partition_ids = np.array([3, 0, 3, 300])
    values = np.array([-(2**63), 5, 2**63 - 1, 0])
    blocks = partition_into_blocks(partition_ids, [values, partition_ids])
    assert blocks["part"].to_pylist() == [0, 3, 300]
    assert unpack(blocks["block"][1], 2).tolist() == [[-(2**63), 2**63 - 1], [3, 3]]
