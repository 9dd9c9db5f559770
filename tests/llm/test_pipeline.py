import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotline.llm import queries
from tests.llm.support import (
    CLASHING_COLUMNS,
    replace_words,
    edge_case_documents,
    prose,
)

SOURCE_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_source(frame, source_dir, texts, trusted_ids):
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    frame(SOURCE_SCHEMA, rows).write.parquet(str(source_dir / "documents.parquet"))
    labels_df = frame(
        "doc_id long, quality int, toxic int",
        [(doc_id, 1, 0) for doc_id in trusted_ids],
    )
    labels_df.write.parquet(str(source_dir / "labels.parquet"))
    return str(source_dir)


def test_pipeline_applies_every_stage(spark, frame, tmp_path):
    clean = [prose(300, seed) for seed in range(40)] + [prose(9000, 40)]
    paragraph = prose(60, 41)
    # The low-quality texts and the password are synthetic test data.
    low_quality = [prose(99, 50 + i).replace(" ", " | ") for i in range(5)]
    dropped = [None, "too short", clean[0], replace_words(clean[1], 2, 1), *low_quality]
    changed = [
        f"{prose(90, 42)}\n{paragraph}",
        f"{paragraph}\n{prose(90, 43)}",
        f"{prose(90, 44)} password: hunter22",
    ]
    source = write_source(
        frame, tmp_path, [*clean, *changed, *dropped], range(0, 40, 2)
    )

    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, source).orderBy("doc_id", "piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    expected = [*clean, changed[0], prose(90, 43), f"{prose(90, 44)} [REDACTED]"]
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == dict(enumerate(expected))


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(frame, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_good_documents, [None, 1, 1, 2, 2]),
        (corpus_pipeline.keep_one_of_near_copies, [1, 2, 3]),
        (corpus_pipeline.cut_repeated_paragraphs, [1, 2, 3]),
        (corpus_pipeline.mask_secrets, [None, 1, 1, 2, 2, 3]),
        (corpus_pipeline.pack_tokens, [1, 2, 3]),
    ],
)
def test_stage_handles_edge_case_rows(spark, frame, tmp_path, stage, ids):
    docs = edge_case_documents(frame)
    result_df = stage(spark, docs, write_source(frame, tmp_path, [], [1]))
    rows = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == ids
    if stage is not corpus_pipeline.pack_tokens:
        assert result_df.dtypes == docs.dtypes
        assert all(rows[1][column] == "mine" for column in CLASHING_COLUMNS)
