import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lotline.llm import queries
from lotline.llm.batches import sizes_to_offsets
from lotline.llm.piece_codec import PieceCodec, decode_ids, encode_texts
from lotline.llm.viterbi import UNKNOWN_ID, PieceTrie, StreamingViterbi, viterbi_segment
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, prose

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


def reference_viterbi(pieces, text):
    """Segment a text with non-streaming Viterbi, breaking score ties by the longest final piece."""
    unknown = (UNKNOWN_ID, min(score for _, score in pieces.values()) - 10)
    best = [(0, [])]
    for end in range(1, len(text) + 1):
        edges = [
            (start, pieces.get(text[start:end], start == end - 1 and unknown))
            for start in range(end)
        ]
        paths = [
            (best[start][0] + edge[1], [*best[start][1], edge[0]])
            for start, edge in edges
            if edge
        ]
        best.append(max(paths, key=lambda path: path[0]))
    return best[-1][1]


def build_model_proto(scores, byte_fallback, model_type=UNIGRAM):
    """Build a serialized SentencePiece model protobuf from synthetic piece scores."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    reserved = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    reserved += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    return b"".join(
        [
            *reserved,
            *(encode_piece(text, score, 1) for text, score in scores.items()),
            trainer_spec,
        ]
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=5), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=5),
)
def test_streaming_viterbi_matches_reference(scores, parts):
    pieces = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(scores.items())
    }
    texts = [part * 5 for part in parts]
    code_points = np.array(list(map(ord, "".join(texts))), np.uint32)
    _, ids = viterbi_segment(
        PieceTrie(pieces), code_points, sizes_to_offsets([len(text) for text in texts])
    )
    assert ids.tolist() == [
        piece_id for text in texts for piece_id in reference_viterbi(pieces, text)
    ]


def test_streaming_viterbi_commits_ids_with_bounded_window(codec):
    viterbi = StreamingViterbi(codec.trie, 1)
    committed_count = 0
    for character in prose(500, 1).replace(" ", ""):
        viterbi.feed(np.array([ord(character)]))
        committed_count += sum(len(ids) for *_, ids in viterbi.commit())
        assert (
            len(viterbi.lane) < codec.trie.lengths.max()
            and len(viterbi.backpointers) < 32
        )
    assert committed_count > 500


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_ids_match_sentencepiece(tmp_path, byte_fallback):
    rng = random.Random(5)
    sample = prose(400, 2).replace(" ", "▁")
    starts = rng.sample(range(len(sample)), 900)
    # SentencePiece sums scores in float32. Multiples of 1/64 are exact, so rounding cannot affect tie-breaking.
    scores = {
        sample[start : start + rng.randint(1, 6)]: rng.randint(-768, -192) / 64
        for start in starts
    }
    (model_path := tmp_path / "unigram.model").write_bytes(
        build_model_proto(scores, byte_fallback)
    )
    reference = SentencePieceProcessor(model_file=str(model_path))
    codec = PieceCodec(str(model_path))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "東京",
        "  東京  東 ",
        *(prose(12, seed) for seed in range(200)),
    ]
    (ids,) = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert [text.decode() for text in codec.decode(ids)[0]] == [
        reference.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-5, -1), min_size=8
    ),
    st.lists(st.text("aaabbb c", max_size=60), min_size=1, max_size=8),
)
def test_bpe_ids_match_sentencepiece_for_any_merge_ranks(
    tmp_path_factory, ranks, texts
):
    model_path = tmp_path_factory.getbasetemp() / "bpe.model"
    model_path.write_bytes(
        build_model_proto(ranks | dict.fromkeys("ab▁", -9), False, BPE)
    )
    (ids,) = PieceCodec(str(model_path)).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(model_path)).encode(
        texts
    )


def test_texts_round_trip_and_ids_match_sentencepiece(documents, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> <unk> <0x41>",
        "a" * 3000,
        " " * 500,
        prose(400_000, 3),
    ]
    rows = collect_by_id(
        decode_ids(encode_texts(documents(texts), codec), codec, result="decoded")
    )
    reference = SentencePieceProcessor(model_proto=codec.definition)
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id].ids, rows[doc_id].decoded) == (
            reference.encode(text or ""),
            text or "",
        )


def test_decodes_null_special_and_out_of_range_ids(frame, codec):
    rows = list(
        enumerate([None, [], [1, 2], [None], [-1], [10**6], [3 + 0xFF], [1, 264, 264]])
    )
    decoded = collect_by_id(
        decode_ids(frame("doc_id long, ids array<long>", rows), codec)
    )
    assert [decoded[i].text for i in range(8)] == [
        "",
        "",
        "",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
        "�",
        "a a",
    ]


def test_sample_corpus_matches_sentencepiece(spark, small, codec):
    reference = SentencePieceProcessor(model_proto=codec.definition)
    expected = {
        row.doc_id: reference.encode(row.text)
        for row in queries.read_corpus_table(spark, small).collect()
    }
    actual = collect_by_id(queries.document_piece_ids(spark, small))
    assert actual == {
        doc_id: (doc_id, len(ids), ids, True) for doc_id, ids in expected.items()
    }
