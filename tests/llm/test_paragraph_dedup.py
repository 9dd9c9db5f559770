import random

import pytest

import corpus_pipeline
from lotline.llm import queries
from lotline.llm.paragraph_dedup import remove_repeated_paragraphs
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, prose, split_words


def assert_removed_spans_match(texts, rows):
    for doc_id, text in enumerate(texts):
        removed_offsets = {
            offset for span in rows[doc_id].removed for offset in range(*span)
        }
        assert rows[doc_id].text == "".join(
            c for offset, c in enumerate(text or "") if offset not in removed_offsets
        )


@pytest.mark.parametrize("options", [{}, {"min_words": 4}])
def test_line_dedup_matches_sequential_scan(documents, tiny_batches, options):
    rng = random.Random(3)
    pool = [prose(rng.randint(0, 9), seed) for seed in range(70)]
    formatters = (str, str.upper, lambda line: f" {line.replace(' ', ' \t')}\r")
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(pool, k=6))
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"İİ K\n{texts[0]}"]
    rows = collect_by_id(
        remove_repeated_paragraphs(documents(texts), passage_words=None, **options)
    )

    seen = set()
    for doc_id, text in enumerate(texts):
        *terminated_lines, last_line = (text or "").split("\n")
        expected = ""
        for line in [*(f"{line}\n" for line in terminated_lines), last_line]:
            dedup_key = tuple(split_words(line.lower()))
            expected += (
                ""
                if len(dedup_key) >= options.get("min_words", 1) and dedup_key in seen
                else line
            )
            seen.add(dedup_key)
        assert rows[doc_id].text == expected
    assert_removed_spans_match(texts, rows)


def test_keeps_only_first_occurrence_of_inline_passage(documents):
    passages = [
        [f"p{seed}x{i}" for i in range(50 + seed % 3 * 20)] for seed in range(30)
    ]
    texts = [
        f"{prose(60, 2 * i)} {' '.join(passages[i % 30])} {prose(45, 2 * i + 1)}"
        for i in range(120)
    ]
    clean_texts = [f"Chapter one\n{prose(200, 1000 + i)}" for i in range(30)]
    rows = collect_by_id(remove_repeated_paragraphs(documents([*texts, *clean_texts])))
    assert [doc_id for doc_id in range(150) if rows[doc_id].removed] == [
        *range(30, 120),
        *range(121, 150),
    ]
    assert [rows[120 + i].text for i in range(30)] == [
        clean_texts[0],
        *(prose(200, 1000 + i) for i in range(1, 30)),
    ]
    for doc_id in range(30, 120):
        assert not set(passages[doc_id % 30][12:-12]) & set(rows[doc_id].text.split())
        assert rows[doc_id].text.startswith(prose(58, 2 * doc_id))
    assert_removed_spans_match([*texts, *clean_texts], rows)


def test_keeps_only_first_occurrence_of_short_lines(spark, documents, tmp_path):
    notice = prose(9, 1)
    first_body = prose(30, 2)
    second_body = prose(30, 3)
    docs = documents(
        [
            f"Menu\n{first_body}\n\n{notice}\nmenu",
            f"{notice}\n\n{second_body}\n MENU\nend",
            notice,
        ]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = {0: f"Menu\n{first_body}\n\n{notice}\n", 1: f"\n{second_body}\nend"}
    report_df = queries.deduplicated_paragraphs(spark, str(tmp_path))
    assert dict(report_df.select("doc_id", "text").collect()) == {**expected, 2: ""}
    assert (
        dict(
            corpus_pipeline.cut_repeated_paragraphs(
                spark, docs, str(tmp_path)
            ).collect()
        )
        == expected
    )


def test_empties_duplicate_documents_and_removes_repeats_within_document(documents):
    long_text, line = prose(200_000, 1), prose(25, 2)
    rows = collect_by_id(
        remove_repeated_paragraphs(
            documents([long_text, long_text, f"{line}\nbetween\n{line}\nend"])
        )
    )
    assert [rows[i].text for i in range(3)] == [long_text, "", f"{line}\nbetween\nend"]
