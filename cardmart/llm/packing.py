"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's bag of tokens is hashed to a low-dimensional point, which is mapped to a Hilbert
curve index. Documents are range-sorted by that index, concatenated and split into fixed-length
sequences, so only the last sequence needs padding. Texts are tokenised once, and the sort
shuffles only keys and lengths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import (
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sum_lists,
)
from cardmart.llm.batches import (
    BatchFunction,
    make_batch_builder,
    slice_batches,
    text_or_empty,
    with_computed_columns,
)
from cardmart.llm.byte_bpe import BytePairEncoder, BytePairModel
from cardmart.llm.memory import map_batches, limit_batch_size
from cardmart.llm.words import binary_array, to_byte_buffers
from cardmart.operators.running import running_sum, with_running_measures
from cardmart.sources.scratch import stage

BITS_PER_DIMENSION = 15
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, curve_key long"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece in each sequence.

    Each ``text`` is encoded with a byte-level BPE tokenizer and terminated with ``end_id``, giving
    ``doc_tokens`` ids. A piece holds ``length`` ids from position ``start``, placed at ``offset``
    in sequence ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers.

    A null or empty text encodes to just the end id, and a long text can span multiple sequences.
    Hilbert index ties are broken by lowest ``doc_id``, nulls first. Duplicate rows are each
    packed, empty input gives an empty result, and other columns are ignored.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "The sequence length must be positive and the end id not negative"
        )
    model = BytePairModel.load(tokenizer_path)
    vocab_size = max(len(model.bytes_per_id), end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)

    tokenised = with_computed_columns(
        documents.select(F.col("doc_id").cast("long"), "text"),
        [F.make_valid_utf8(text_or_empty())],
        "ids binary, doc_tokens long, curve_key long",
        lambda: _make_tokeniser(model, end_id, vocab_size, id_type),
        drop=["text"],
    )
    with limit_batch_size(documents.sparkSession):
        tokenised = stage(tokenised.withColumn("row", F.monotonically_increasing_id()))
    end_offsets = with_running_measures(
        tokenised.drop("ids"),
        [],
        ["curve_key", "doc_id", "row"],
        end=running_sum("doc_tokens"),
    )
    with_offsets = tokenised.join(
        end_offsets.select("row", "end").hint("shuffle_hash"), "row"
    )
    build_batch = make_batch_builder(PIECE_SCHEMA)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield build_batch(*_pieces(batch, sequence_length, id_type))

    with_offsets = with_offsets.select(
        "ids", "doc_id", "doc_tokens", "end", "curve_key"
    )
    return map_batches(with_offsets, split_documents, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, sequence_length: int = 1024) -> DataFrame:
    """Return one row per sequence, with its zero-padded ``ids`` and its piece ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return pieces.groupBy("sequence_id").agg(
        F.rpad(ids, 4 * sequence_length, F.lit(b"\0")).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
        F.sum("length").alias("n_tokens"),
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of ``bits``-bit coordinates.

    This follows Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coords.T.astype(np.int64, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys, parity = np.zeros((2, len(coords)), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            keys = keys << 1 | parity
    return keys


def _make_tokeniser(
    model: BytePairModel, end_id: int, vocab_size: int, id_type: np.dtype
) -> BatchFunction:
    encoder = BytePairEncoder(model)
    # Each token's hash, viewed as four 16-bit integers, is its random projection vector.
    projections = mix(np.arange(vocab_size))

    def tokenise(texts: pa.Array) -> list:
        encoded = encoder.encode(texts)
        id_offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().astype(id_type), id_offsets[1:], end_id
        )
        counts = np.diff(id_offsets) + 1
        return [
            binary_array(ids, lengths_to_offsets(counts)),
            counts,
            _curve_keys(ids, counts, projections),
        ]

    return tokenise


def _curve_keys(
    ids: np.ndarray, counts: np.ndarray, projections: np.ndarray
) -> np.ndarray:
    vectors = projections.take(ids).view("<i2").reshape(len(ids), -1)
    points = np.stack(
        [sum_lists(axis.astype(np.int64), counts) for axis in vectors.T], axis=1
    )
    points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    coords = np.rint((points + 1) / 2 * (2**BITS_PER_DIMENSION - 1))
    return hilbert_keys(coords, BITS_PER_DIMENSION)


def _pieces(batch: pa.RecordBatch, sequence_length: int, id_type: np.dtype) -> list:
    counts = batch["doc_tokens"].to_numpy()
    doc_ends = batch["end"].to_numpy()
    doc_starts = doc_ends - counts
    first_sequence = doc_starts // sequence_length
    n_pieces = (doc_ends - 1) // sequence_length - first_sequence + 1
    doc_idx = parent_indices(n_pieces)
    sequence_ids = concat_ranges(first_sequence, n_pieces)

    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    ids = to_byte_buffers(batch["ids"])[0].view(id_type).astype("<u4")
    return [
        batch["doc_id"].take(doc_idx),
        piece_starts - doc_starts[doc_idx],
        lengths,
        binary_array(ids, lengths_to_offsets(lengths)),
        counts[doc_idx],
        sequence_ids,
        piece_starts - sequence_ids * sequence_length,
        batch["curve_key"].take(doc_idx),
    ]
