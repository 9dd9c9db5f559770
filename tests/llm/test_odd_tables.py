"""Test each document operator on null and duplicate IDs, column name collisions and empty input."""

import pytest

from lotline.llm import queries
from lotline.llm.licenses import scan_licenses
from lotline.llm.minhash_dedup import drop_near_duplicates, near_duplicate_classes
from lotline.llm.packing import pack_pieces
from lotline.llm.paragraph_dedup import remove_repeated_paragraphs
from lotline.llm.piece_codec import PieceCodec, encode_texts
from lotline.llm.quality import score_quality
from lotline.llm.secret_scan import find_secrets
from lotline.llm.suffix_dedup import remove_repeated_strings
from lotline.llm.tokenization import tokenize_into_pieces
from tests.llm.support import CLASHING_COLUMNS, edge_case_documents


def encode(docs):
    return encode_texts(
        docs, PieceCodec(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    )


def pack(docs):
    return pack_pieces(
        tokenize_into_pieces(
            docs, queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        )
    )


EACH_ROW = [None, 1, 1, 2, 2, 3]
EACH_ID = [1, 2, 3]
# Values are (operator, expected doc IDs, overwritten columns); None means input columns are not passed through.
OPERATORS = {
    "quality": (lambda docs: score_quality(docs, docs), EACH_ROW, {"kept", "n_words"}),
    "secrets": (
        lambda docs: find_secrets(docs, queries.fit_corpus_secret_formats(docs)),
        EACH_ROW,
        {"secrets"},
    ),
    "ids": (encode, EACH_ROW, {"ids"}),
    "paragraphs": (remove_repeated_paragraphs, EACH_ID, {"removed"}),
    "strings": (remove_repeated_strings, EACH_ID, {"removed"}),
    "near copies": (drop_near_duplicates, EACH_ID, set()),
    "classes": (near_duplicate_classes, EACH_ID, None),
    "licenses": (scan_licenses, EACH_ID, None),
    "packing": (pack, EACH_ID, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(frame, name):
    operator, expected_ids, overwritten_columns = OPERATORS[name]
    result_df = operator(edge_case_documents(frame))
    rows = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == expected_ids
    if overwritten_columns is not None:
        assert {
            column for column in CLASHING_COLUMNS if rows[1][column] != "mine"
        } == overwritten_columns
    empty_df = operator(edge_case_documents(frame).limit(0))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
