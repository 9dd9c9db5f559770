"""Encode text to SentencePiece token ids with streaming Viterbi, and decode ids back to text.

The ``sentencepiece`` package is used only to load the model and normalise text. The search finds
the most likely path for a unigram model, or the only path consistent with a BPE model's merges, so
the ids match the package's output. The exception is a BPE model's user-defined symbols, which are
treated like any other piece.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotline.llm.batches import (
    BATCH_BYTES,
    Columns,
    binary_slices,
    flatten_to_bytes,
    sizes_to_offsets,
    find_run_boundaries,
    sanitize_text,
    with_arrow_columns,
)
from lotline.llm.merge_order import MergeOrder
from lotline.llm.viterbi import UNKNOWN_ID, PieceTrie, viterbi_segment

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_NUM_LANES = 4096
# Sentinel outside the Unicode range, so no piece can span it.
_BOUNDARY_CODE_POINT = 0x110000
_NUM_PAIR_BUCKETS = 1 << 22


def encode_texts(
    docs: DataFrame, codec: "PieceCodec", result: str = "ids"
) -> DataFrame:
    """Add the token ids of ``text``. Rows are encoded independently; null text gives an empty array."""
    return with_arrow_columns(
        docs, [sanitize_text()], codec.encode, f"{result} array<int>", 2 * BATCH_BYTES
    )


def encode_and_verify(docs: DataFrame, codec: "PieceCodec") -> DataFrame:
    """Like :func:`encode_texts`, but also add ``round_trip``: whether ``ids`` decodes to the exact text."""

    def encode_batch(texts: pa.Array) -> Columns:
        (ids,) = codec.encode(texts)
        return ids, pc.equal(
            pa.array(*codec.decode(ids), pa.binary()), texts.cast(pa.binary())
        )

    return with_arrow_columns(
        docs,
        [sanitize_text()],
        encode_batch,
        "ids array<int>, round_trip boolean",
        2 * BATCH_BYTES,
    )


def decode_ids(
    df: DataFrame, codec: "PieceCodec", ids_col: str = "ids", result: str = "text"
) -> DataFrame:
    """Add the text decoded from ``ids_col``, which is the original text as normalised by the model.

    A null array decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    decode to the unknown-piece marker, and byte ids that form invalid UTF-8 decode to U+FFFD.
    """
    token_ids = F.coalesce(
        F.col(ids_col).cast("array<int>"), F.array().cast("array<int>")
    )
    return with_arrow_columns(
        df, [token_ids], codec.decode, f"{result} binary"
    ).withColumn(result, sanitize_text(result))


class PieceCodec:
    """Encoder and decoder for a SentencePiece model. The model file is read on the driver."""

    def __init__(self, model_file: str):
        self.definition = Path(model_file).read_bytes()
        self._processor = None
        model = SentencePieceProcessor(model_proto=self.definition)
        pieces = _get_scored_pieces(model)
        self.trie = _build_search_trie(pieces)
        self.unknown_id = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.surfaces = [
            _get_surface_bytes(model, piece_id) for piece_id in range(len(model))
        ]
        adds_prefix_space = model.normalize("a").startswith(SPACE_MARK)
        self.has_added_space = adds_prefix_space & np.array(
            [model.id_to_piece(i)[0] == SPACE_MARK for i in range(len(model))]
        )
        adjacent_pairs = _to_code_points(
            "".join({a + b for piece in pieces for a, b in pairwise(piece)})
        )
        self.joined_pairs = _hash_code_point_pairs(
            adjacent_pairs[::2], adjacent_pairs[1::2]
        )

    def encode(self, texts: pa.Array) -> Columns:
        """Return the token ids of each text.

        All paths converge between two characters that are never adjacent within a piece. Splitting
        the text there gives independent chunks, and each distinct chunk is searched only once.
        """
        self._processor = self._processor or SentencePieceProcessor(
            model_proto=self.definition
        )
        normalised = [self._processor.normalize(text) for text in texts.to_pylist()]
        code_points = _to_code_points("".join(normalised))
        text_offsets = sizes_to_offsets([len(text) for text in normalised])
        can_split = np.ones(_NUM_PAIR_BUCKETS, bool)
        can_split[self.joined_pairs] = False
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = can_split[
            _hash_code_point_pairs(code_points[:-1], code_points[1:])
        ]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        chunks = binary_slices(code_points, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._encode_stretches(chunks.dictionary).take(chunks.indices)
        )
        ids = ids.view(np.int32)
        id_offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        # A model without byte fallback emits a single id for a run of unknown characters.
        is_unknown = ids == self.unknown_id
        repeated_unknowns = np.setdiff1d(
            1 + np.flatnonzero(is_unknown[1:] & is_unknown[:-1]), id_offsets
        )
        id_offsets -= np.searchsorted(repeated_unknowns, id_offsets)
        return (
            pa.LargeListArray.from_arrays(
                id_offsets, np.delete(ids, repeated_unknowns)
            ),
        )

    def decode(self, id_lists: pa.Array) -> Columns:
        """Decode each list of ids to bytes, stripping the prefix space added during encoding."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_offsets = flatten_to_bytes(
            pa.array(self.surfaces, pa.large_binary()).take(ids)
        )
        texts = []
        for start, end in pairwise(
            piece_offsets[
                sizes_to_offsets(id_lists.value_lengths().to_numpy())
            ].tolist()
        ):
            if start < end:
                start += self.has_added_space[
                    ids[piece_offsets.searchsorted(start, "right") - 1]
                ]
            texts.append(data[start:end].tobytes())
        return (texts,)

    def _encode_stretches(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids as bytes. Many chunks share a Viterbi lane, each followed by a sentinel."""
        data, offsets = flatten_to_bytes(chunks)
        code_points = np.insert(
            data.view(np.uint32), offsets[1:] // 4, _BOUNDARY_CODE_POINT
        )
        offsets = offsets // 4 + np.arange(len(offsets))
        lane_offsets = offsets[
            find_run_boundaries(offsets[:-1] * _NUM_LANES // max(len(code_points), 1))
        ]
        ends, ids = viterbi_segment(self.trie, code_points, lane_offsets)
        is_text = code_points[ends - 1] != _BOUNDARY_CODE_POINT
        ends, ids = ends[is_text], ids[is_text]

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        is_unknown = ids == UNKNOWN_ID
        unknown_code_points = code_points[ends[is_unknown] - 1]
        id_counts = np.ones(len(ids), np.int64)
        id_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        ids = np.repeat(ids, id_counts)
        ids[ids == UNKNOWN_ID] = self.byte_ids[
            list(unknown_code_points.tobytes().decode("utf-32-le").encode())
        ]
        return binary_slices(
            ids, sizes_to_offsets(id_counts)[np.searchsorted(ends, offsets, "right")]
        )


def _get_scored_pieces(model: SentencePieceProcessor) -> dict[str, tuple[int, float]]:
    """Return the id and score of every piece that can be matched in text."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    )
    return {
        model.id_to_piece(piece_id): (piece_id, model.get_score(piece_id))
        for piece_id in ids
    }


def _build_search_trie(pieces: dict[str, tuple[int, float]]) -> PieceTrie:
    """Build the Viterbi trie. If all scores are integers, they are BPE merge ranks, not log-probabilities."""
    if not all(score.is_integer() for _, score in pieces.values()):
        return PieceTrie(pieces)
    merge_order = MergeOrder(pieces)
    return PieceTrie(
        {piece: (piece_id, 0.0) for piece, piece_id in merge_order.reachable.items()},
        merge_order.stay_apart,
    )


def _get_surface_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id):
        return b""
    return (
        UNKNOWN_TEXT if model.is_unknown(piece_id) else piece.replace(SPACE_MARK, " ")
    ).encode()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_code_point_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of code points. A collision is harmless: it only leaves two chunks unsplit."""
    return (first * 4099 + second) & (_NUM_PAIR_BUCKETS - 1)
