import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotline.llm import queries
from lotline.llm.packing import assemble_sequences, pack_pieces, plan_slots
from lotline.llm.tokenization import CachingEncoder, tokenize_into_pieces
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def tokenizer(request):
    """Return the tokenizer path, a reference encoding function and the encoder under test."""
    path = queries.resolve_tokenizer_path(request.param)
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    return (
        path,
        lambda text: reference.encode(text or "", add_special_tokens=False).ids,
        CachingEncoder(reference.to_str()),
    )


def sequence_token_counts(placements):
    """Return sorted token counts per sequence, asserting that ``(sequence, offset, length)`` entries are contiguous."""
    token_counts = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    return sorted(token_counts.values())


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    bins = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = max((used for used in bins if used + length <= 24), default=0)
        bins.append(length + (best_fit and bins.pop(bins.index(best_fit))))
    placements = [
        (
            s.first_sequence + i // s.per_sequence,
            s.first_offset + i % s.per_sequence * s.length,
            s.length,
        )
        for s in plan_slots(histogram, 24)
        for i in range(s.count)
    ]
    assert sequence_token_counts(placements) == sorted(bins)
    assert Counter(length for *_, length in placements) == histogram


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 10_000
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n\t 　\x85\x1c'sé1.東", "  ", "<|endoftext|>"])),
        min_size=1,
    )
)
def test_caching_encoder_matches_reference_tokenizer(tokenizer, parts):
    _, reference_encode, encoder = tokenizer
    texts = list(map("".join, parts))
    tokens, offsets = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


def test_documents_round_trip_through_packed_sequences(documents, tokenizer):
    path, reference_encode, _ = tokenizer
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127, 128)),
        prose(20_000, 1),
        *["same text"] * 50,
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(texts), path, max_tokens=64), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rebuilt = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(rebuilt[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        rebuilt[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert rebuilt == {
        doc_id: [*reference_encode(text), 0] for doc_id, text in enumerate(texts)
    }
    assert max(map(len, sequences.values())) == 64


def test_layout_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    packed_df = pack_pieces(pieces_df, 50)
    expected = collect_sorted_tuples(packed_df)
    assert "SinglePartition" not in physical_plan(packed_df)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert (
            collect_sorted_tuples(pack_pieces(pieces_df.repartition(5), 50)) == expected
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_handles_duplicate_pieces_and_column_name_collisions(frame):
    schema = "doc_id long, piece int, length int, offset string, `count` int, `row` int"
    pieces_df = frame(schema, [(None, 0, 3, "x", 1, 2)] * 3)
    assert [row[3:] for row in collect_sorted_tuples(pack_pieces(pieces_df, 7))] == [
        (1, 2, 0, 0),
        (1, 2, 0, 3),
        (1, 2, 1, 0),
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_lengths(frame, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(frame("doc_id long, piece int, length long", [(1, 0, length)]), 8)


def test_sample_corpus_is_packed_tightly(spark, small):
    reference = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    docs = queries.read_corpus_table(spark, small).collect()
    ids = {
        row.doc_id: np.array(
            [*reference.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for row in docs
    }
    rows = queries.packed_documents(spark, small).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    token_counts = sequence_token_counts(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sum(token_counts) == sum(map(len, ids.values())) and token_counts[-1] == 2048
    assert len(token_counts) <= sum(token_counts) / 2048 + 2
