"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A double-array trie finds all pieces starting at each character, and the Viterbi algorithm picks the path
with the highest total log score. Characters not covered by any piece fall back to byte pieces.
Encoding is vectorized across the distinct words of a batch, one position at a time.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from meterlens.llm import arrays
from meterlens.llm.frames import add_struct_fields, spread, text_or_empty
from meterlens.llm.trie import DoubleArrayTrie, build_trie

# The character that represents a space in pieces, and the unknown-character penalty relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# Sentinel byte that never occurs in UTF-8, so trie matches cannot cross word boundaries.
_WORD_END = 0xFF
# Processing is vectorized across words up to this byte position. The few longer words finish in a Python loop.
_LOCKSTEP = 96
_SLICE_BYTES = 1 << 20


class PieceModel(NamedTuple):
    """A piece vocabulary. `byte_ids` maps each byte to its piece id, or to the unknown id without byte fallback."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    leading_space: bool
    normaliser: bytes | None


def read_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece `.model` file on the driver.

    A unigram model stores log probabilities, and its encoding matches SentencePiece's. A BPE model
    stores merge ranks, which are converted to log probabilities using Zipf's law; the resulting ids
    decode to the same text, but may differ from those that BPE merges would produce.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    piece_type = proto.SentencePiece
    normaliser_spec = proto.normalizer_spec
    surfaces = [
        piece.piece.replace(SPACE_MARKER, " ").encode() for piece in proto.pieces
    ]
    types = np.array([piece.type for piece in proto.pieces])
    normal_ids = np.flatnonzero(types == piece_type.NORMAL)
    vocab = {
        surfaces[i]: i
        for i in np.flatnonzero(
            (types == piece_type.NORMAL) | (types == piece_type.USER_DEFINED)
        )
    }
    if any(b" " in surface.lstrip(b" ") for surface in vocab):
        raise ValueError(f"{path} has pieces that span words")

    scores = np.array([piece.score for piece in proto.pieces])
    if proto.trainer_spec.model_type != proto.trainer_spec.UNIGRAM:
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = np.log(
            weights / weights.sum()
        ).astype(np.float32)
    unknown_id = int(np.flatnonzero(types == piece_type.UNKNOWN)[0])
    scores[unknown_id] = scores[normal_ids].min() - UNKNOWN_PENALTY
    surfaces[unknown_id] = proto.trainer_spec.unk_surface.encode()
    byte_ids = np.full(256, unknown_id, np.int32)
    for i, piece in enumerate(proto.pieces):
        if piece.type == piece_type.BYTE:
            surfaces[i] = bytes.fromhex(piece.piece[3:5])
            byte_ids[surfaces[i][0]] = i
        elif piece.type == piece_type.CONTROL:
            surfaces[i] = b""
    normaliser = (
        proto.SerializeToString()
        if normaliser_spec.precompiled_charsmap
        or normaliser_spec.remove_extra_whitespaces
        else None
    )
    surfaces = pa.array(surfaces, pa.large_binary())
    return PieceModel(
        build_trie(vocab),
        scores,
        surfaces,
        byte_ids,
        unknown_id,
        normaliser_spec.add_dummy_prefix,
        normaliser,
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each full text, adding `piece_ids`, `n_pieces`, `n_byte_pieces` and `round_trip` (decoding restores it).

    Null and empty texts yield no pieces. Ties between paths are broken in favor of the longer last
    piece. A literal space marker in the text is encoded as bytes, so that it does not decode to a
    space. Rows are encoded independently, so null or duplicate ids have no effect, and there is no shuffle.
    """
    is_byte = np.zeros(len(model.scores), bool)
    is_byte[model.byte_ids[model.byte_ids != model.unknown_id]] = True

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, model)
        offsets = ids.offsets.to_numpy()
        return arrays.make_struct_array(
            piece_ids=ids,
            n_pieces=np.diff(offsets).astype(np.int64),
            n_byte_pieces=arrays.segment_sums(is_byte[ids.values.to_numpy()], offsets),
            round_trip=pc.equal(decode_ids(ids, model), texts),
        )

    @arrow_udf(
        "piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(encode_and_verify, arrays.iter_slices(texts, _SLICE_BYTES))

    return add_struct_fields(
        spread(docs), encode_udf(text_or_empty()), encode_udf.returnType.names
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add a `text` column decoded from `piece_ids`.

    A null array decodes to an empty string, and control pieces are skipped. Null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, model)

    return encoded.withColumn(
        "text", decode_udf(coalesce("piece_ids", array().cast("array<int>")))
    )


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode each text as a list of piece ids."""
    if model.normaliser:
        normalised = SentencePieceProcessor(model_proto=model.normaliser).normalize(
            texts.to_pylist()
        )
        texts = pc.replace_substring(
            pa.array(normalised, pa.string()), SPACE_MARKER, " "
        )
    elif model.leading_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    words, word_indices, offsets = arrays.split_before_spaces(texts)
    ids, word_offsets = _encode_words(words, model)
    lengths = np.diff(word_offsets)[word_indices]
    text_offsets = arrays.lengths_to_offsets(lengths)[offsets].astype(np.int32)
    return pa.ListArray.from_arrays(
        text_offsets, ids[arrays.concat_ranges(word_offsets[word_indices], lengths)]
    )


def decode_ids(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of piece ids to text."""
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids < 0) | (ids >= len(model.surfaces)), model.unknown_id, ids)
    data, piece_offsets = arrays.to_utf8_bytes(model.surfaces.take(ids))
    raw = arrays.from_utf8_bytes(
        data,
        piece_offsets[arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())],
        pa.large_binary(),
    )
    if model.leading_space:
        raw = pc.if_else(
            pc.starts_with(raw, " "), pc.binary_replace_slice(raw, 0, 1, ""), raw
        )
    return pa.array(
        [text.decode(errors="replace") for text in raw.to_numpy(zero_copy_only=False)],
        pa.string(),
    )


def _encode_words(words: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty words, returning their concatenated piece ids and the per-word offsets."""
    data, offsets = arrays.to_utf8_bytes(words)
    data = np.insert(data, offsets[1:], _WORD_END)
    offsets = offsets + np.arange(len(offsets))
    pos_in_word = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    backpointers, last_piece_ids = _viterbi(
        *_build_lattice(data, model), pos_in_word, model.scores
    )

    on_path = np.zeros(len(data), bool)
    ends = offsets[1:] - 1
    for word in np.flatnonzero(pos_in_word[ends] > _LOCKSTEP):
        while pos_in_word[ends[word]] > _LOCKSTEP:
            on_path[ends[word]] = True
            ends[word] = backpointers[ends[word]]
    while len(ends := ends[pos_in_word[ends] > 0]):
        on_path[ends] = True
        ends = backpointers[ends]

    ends = np.flatnonzero(on_path)
    starts = backpointers[ends]
    ids = last_piece_ids[ends]
    widths = np.where(ids == model.unknown_id, ends - starts, 1)
    starts = arrays.concat_ranges(starts, widths)
    ids = np.repeat(ids, widths)
    ids = np.where(ids == model.unknown_id, model.byte_ids[data[starts]], ids)
    # Without byte fallback, collapse consecutive unknown bytes into one unknown piece.
    is_unknown = ids == model.unknown_id
    keep_mask = ~(is_unknown & np.roll(is_unknown, 1) & (pos_in_word[starts] > 0))
    return ids[keep_mask], np.searchsorted(starts[keep_mask], offsets)


def _build_lattice(
    data: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and id of each piece match, adding an unknown piece where no one-character piece exists."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
    char_ends = np.zeros(len(data), np.int32)
    char_ends[char_starts[:-1]] = char_starts[1:]
    char_starts = char_starts[data[char_starts] != _WORD_END]
    starts, ends, ids = model.trie.matches(data, char_starts)
    is_covered = np.zeros(len(data), bool)
    is_covered[starts[ends == char_ends[starts]]] = True
    unknown_starts = char_starts[~is_covered[char_starts]]
    unknown_ids = np.full(len(unknown_starts), model.unknown_id, np.int32)
    return (
        np.append(starts, unknown_starts),
        np.append(ends, char_ends[unknown_starts]),
        np.append(ids, unknown_ids),
    )


def _viterbi(
    starts: np.ndarray,
    ends: np.ndarray,
    ids: np.ndarray,
    pos_in_word: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and id of the last piece on the best path to each position."""
    best_scores = np.where(pos_in_word == 0, 0.0, -np.inf)
    best_edges = np.zeros(len(pos_in_word), np.int64)
    edge_steps = np.minimum(pos_in_word, _LOCKSTEP).astype(np.uint8)[starts]
    step_ends = np.cumsum(np.bincount(edge_steps, minlength=_LOCKSTEP))[:_LOCKSTEP]
    *edges_by_step, tail = np.split(np.argsort(edge_steps, kind="stable"), step_ends)
    for edges in edges_by_step:
        path_scores = best_scores[starts[edges]] + scores[ids[edges]]
        improved = np.flatnonzero(path_scores > best_scores[ends[edges]])
        improved_ends = ends[edges[improved]]
        best_scores[improved_ends], best_edges[improved_ends] = (
            path_scores[improved],
            edges[improved],
        )

    tail = tail[np.argsort(starts[tail], kind="stable")]
    best_scores_view = best_scores.data
    best_edges_view = best_edges.data
    for edge, start, end, score in zip(
        tail.data, starts[tail].data, ends[tail].data, scores[ids[tail]].data
    ):
        if (path_score := best_scores_view[start] + score) > best_scores_view[end]:
            best_scores_view[end], best_edges_view[end] = path_score, edge
    return starts[best_edges], ids[best_edges]
