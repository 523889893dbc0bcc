"""SentencePiece encoding and decoding on a lattice of piece occurrences.

Words in a batch that the task has not cached are concatenated and indexed with a suffix array.
A binary search per piece finds its occurrences, which form the edges of the lattice. The edges are
sorted by position and relaxed from left to right.

BPE scores are merge priorities, so the highest-scoring path is not the BPE encoding. The encoding
is the unique path on which no two adjacent pieces would have merged across their boundary
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Relaxing edges with this
compatibility check produces exactly the same ids as the SentencePiece library.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardmart.llm.arrays import (
    lookup_sorted,
    mix,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from cardmart.llm.batches import BatchFunction, column, with_computed_columns
from cardmart.llm.suffix_array import SEPARATOR, find_occurrences
from cardmart.llm.word_cache import WordCache
from cardmart.llm.words import binary_array, to_byte_buffers

SPACE_MARK = "▁"
NO_PIECE = -1
NO_MERGE_SCORE = -np.inf
PAIR_CACHE_SIZE = 1 << 20
ENCODE_BATCH_BYTES = 2 << 20
# Synthetic text that a normalising or non-BPE model would encode differently.
PROBE_TEXT = " Ｕnhesitatingly  ﬁled\tantidisestablishmentarianism, 1234 ações\u00a0\U0001f9ff\n "


@dataclass(frozen=True)
class PieceModel:
    """A BPE model stored as vocabulary-sized arrays indexed by piece id.

    ``spellings`` and ``lengths`` hold the bytes of the pieces reachable by merging. For each
    merge step, ``step_scores`` holds the score of the next merge, and ``leftmost`` and
    ``rightmost`` hold the first and last sub-pieces before that merge.
    """

    spellings: np.ndarray
    lengths: np.ndarray
    step_scores: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    merge_pairs: np.ndarray
    merge_scores: np.ndarray
    byte_ids: np.ndarray
    decoded: list[bytes]
    decoded_first: list[bytes]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback and no normalisation; reject any other model."""
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        piece_to_score = {
            piece: processor.get_score(i) for piece, i in piece_to_id.items()
        }
        merges = sorted(
            (piece_to_id[piece[:split]] * len(ids) + piece_to_id[piece[split:]], score)
            for piece, score in piece_to_score.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        )
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        raw_bytes = {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        decoded_first = [
            raw_bytes.get(i) or processor.decode([i]).encode() for i in ids
        ]
        piece_bytes = {i: piece.encode() for piece, i in piece_to_id.items()}

        steps_shape = (len(ids), max(map(len, piece_to_id)))
        model = cls(
            spellings=np.zeros(
                (len(ids), max(map(len, piece_bytes.values()))), np.uint8
            ),
            lengths=np.zeros(len(ids), np.int32),
            step_scores=np.full(steps_shape, NO_MERGE_SCORE, np.float32),
            leftmost=np.zeros(steps_shape, np.int32),
            rightmost=np.zeros(steps_shape, np.int32),
            merge_pairs=np.array([pair for pair, _ in merges], np.int64),
            merge_scores=np.array([score for _, score in merges], np.float32),
            byte_ids=np.array(byte_ids, np.int32),
            decoded=[piece_bytes.get(i, decoded_first[i]) for i in ids],
            decoded_first=decoded_first,
        )
        for piece in piece_to_id:
            model._trace_merges(piece, piece_to_id, piece_to_score)

        spans_words = any(" " in piece.lstrip(" ") for piece in piece_to_id)
        if spans_words or _Encoder(model)(pa.array([PROBE_TEXT]))[0][
            0
        ].as_py() != processor.encode(PROBE_TEXT):
            raise ValueError(
                f"Not a BPE model with byte fallback and no normalisation: {path}"
            )
        return model

    def all_spellings(self) -> pa.Array:
        """Return the decoded bytes of all pieces: mid-text forms, then start-of-text forms."""
        return pa.array(self.decoded + self.decoded_first, pa.large_binary())

    def _trace_merges(
        self, piece: str, piece_to_id: dict[str, int], piece_to_score: dict[str, float]
    ) -> None:
        i, parts = piece_to_id[piece], list(piece)
        for step in range(len(piece)):
            self.leftmost[i, step], self.rightmost[i, step] = (
                piece_to_id[parts[0]],
                piece_to_id[parts[-1]],
            )
            scores = [
                piece_to_score.get(left + right, NO_MERGE_SCORE)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores, default=NO_MERGE_SCORE)) == NO_MERGE_SCORE:
                break
            self.step_scores[i, step], merge_idx = best_score, scores.index(best_score)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        if parts == [piece]:
            self.lengths[i] = len(piece.encode())
            self.spellings[i, : self.lengths[i]] = list(piece.encode())

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenation back into the same two pieces.

        Both pieces replay their own merges, highest score first and leftmost on a tie, until a
        merge across the boundary would take priority.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx, (left_step, right_step) = np.arange(len(left)), np.zeros(
            (2, len(left)), np.int64
        )
        while len(pair_idx):
            left_idx = (left[pair_idx], left_step)
            right_idx = (right[pair_idx], right_step)
            boundary_pair = (
                self.rightmost[left_idx] * np.int64(len(self.lengths))
                + self.leftmost[right_idx]
            )
            boundary_score = lookup_sorted(
                self.merge_pairs, self.merge_scores, boundary_pair, NO_MERGE_SCORE
            )
            left_score = self.step_scores[left_idx]
            right_score = self.step_scores[right_idx]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pair_idx[merges_across]] = False

            is_active = ~merges_across & (
                np.maximum(left_score, right_score) > NO_MERGE_SCORE
            )
            left_step = (left_step + (left_score >= right_score))[is_active]
            right_step = (right_step + (left_score < right_score))[is_active]
            pair_idx = pair_idx[is_active]
        return is_compatible


def encode_texts(
    df: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "ids",
    verify: bool = False,
) -> DataFrame:
    """Replace ``text_col`` with an array of piece ids in ``ids_col``, without a shuffle.

    With ``verify``, the same task decodes the ids and records in ``round_trip`` whether the result
    matches the input. Null stays null and empty text yields an empty array. Texts are never
    truncated and duplicate rows are kept. Other columns are preserved unless an output column has
    the same name.
    """

    def make_batch_fn() -> BatchFunction:
        encode = _Encoder(model)
        decode_table = model.all_spellings()

        def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
            [id_lists] = encode(texts)
            matches_input = pc.equal(
                _decode_pieces(id_lists, decode_table), texts.cast(pa.large_binary())
            )
            return [id_lists, matches_input.fill_null(texts.is_null())]

        return encode_and_verify if verify else encode

    schema = f"`{ids_col}` array<int>" + (", round_trip boolean" if verify else "")
    return with_computed_columns(
        df, [text_col], schema, make_batch_fn, drop=[text_col], size=ENCODE_BATCH_BYTES
    )


def decode_ids(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the text decoded from ``ids_col``, without a shuffle.

    This is the inverse of ``encode_texts``, except that U+2581, the model's space marker, decodes
    to a space. A null array, or one containing a null or out-of-vocabulary id, yields null.
    Control ids decode to an empty string, and invalid UTF-8 bytes become U+FFFD.
    """

    def make_batch_fn() -> BatchFunction:
        decode_table = model.all_spellings()
        return lambda id_lists: [_decode_pieces(id_lists, decode_table)]

    decoded_df = with_computed_columns(
        df, [ids_col], f"`{text_col}` binary", make_batch_fn
    )
    return decoded_df.withColumn(
        text_col, F.make_valid_utf8(column(text_col).cast("string"))
    )


class _Encoder:
    """Per-task encoder that caches word encodings and pair compatibility across batches."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._words = WordCache(self._encode_words)
        self._tested_pairs = np.full(PAIR_CACHE_SIZE, -1, np.int64)
        self._verdicts = np.zeros(PAIR_CACHE_SIZE, bool)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, offsets = to_byte_buffers(
            pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        )
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        ids = self._words.encode(
            data, offsets + lengths_to_offsets(is_non_empty), is_word_start
        )
        return [pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffers(words)
        ids = self._ids_by_position(np.insert(data, offsets[1:], SEPARATOR))
        word_starts = offsets + np.arange(len(offsets))
        ids[word_starts[1:] - 1] = NO_PIECE
        piece_starts = np.flatnonzero(ids != NO_PIECE)
        id_offsets = np.searchsorted(piece_starts, word_starts)
        return pa.ListArray.from_arrays(id_offsets, ids[piece_starts])

    def _ids_by_position(self, text: np.ndarray) -> np.ndarray:
        """Return the id of the piece starting at each byte, or ``NO_PIECE`` if there is none."""
        lengths = self._model.lengths
        piece_ids, starts = find_occurrences(text, self._model.spellings, lengths)
        ends = starts + lengths[piece_ids]

        # Positions that no edge spans split the lattice into segments that are relaxed together.
        start_counts, end_counts = (
            np.bincount(idx, minlength=len(text) + 1) for idx in (starts + 1, ends)
        )
        boundaries = np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)
        depth = concat_ranges(0, np.diff(boundaries))
        backpointers = self._relax(piece_ids, starts, ends, depth)

        ids = np.where(depth == 0, self._model.byte_ids[text], NO_PIECE)
        positions = boundaries[backpointers[boundaries] != NO_PIECE]
        while len(positions):
            last_ids = backpointers[positions]
            positions = positions - lengths[last_ids]
            ids[positions] = last_ids
            positions = positions[depth[positions] > 0]
        return ids

    def _relax(
        self,
        piece_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Return the last piece in the encoding of the segment prefix ending at each position."""
        backpointers = np.full(len(depth) + 1, NO_PIECE, np.int64)
        edge_depth = depth.astype(np.min_scalar_type(depth.max()))[starts]
        edge_order = np.argsort(edge_depth, kind="stable")
        for run_start, run_length in zip(*runs(edge_depth[edge_order])):
            edges = edge_order[run_start : run_start + run_length]
            if run_start:
                edges = edges[
                    self._stay_apart(backpointers[starts[edges]], piece_ids[edges])
                ]
            backpointers[ends[edges]] = piece_ids[edges]
        return backpointers

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * len(self._model.lengths) + right
        slots = mix(pairs).view(np.int64) & (PAIR_CACHE_SIZE - 1)
        is_compatible = self._verdicts[slots]
        if len(misses := np.flatnonzero(self._tested_pairs[slots] != pairs)):
            is_compatible[misses] = self._model.stay_apart(left[misses], right[misses])
            self._tested_pairs[slots[misses]], self._verdicts[slots[misses]] = (
                pairs[misses],
                is_compatible[misses],
            )
        return is_compatible


def _decode_pieces(id_lists: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    n_pieces = len(decode_table) // 2
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy().copy()
    invalid_idx = np.flatnonzero((ids < 0) | (ids >= n_pieces))
    ids[invalid_idx] = 0
    is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
    is_valid[np.searchsorted(offsets, invalid_idx, "right") - 1] = False

    is_non_empty = pc.binary_length(decode_table).to_numpy() > 0
    non_empty_idx = np.append(np.flatnonzero(is_non_empty[ids]), len(ids))
    first_idx = non_empty_idx[np.searchsorted(non_empty_idx, offsets[:-1])]
    ids[first_idx[first_idx < offsets[1:]]] += n_pieces
    data, piece_offsets = to_byte_buffers(decode_table.take(ids))
    return pc.if_else(is_valid, binary_array(data, piece_offsets[offsets]), None)
