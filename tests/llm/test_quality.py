import math
from collections import Counter
from itertools import pairwise

import pytest

from lotline.llm import queries
from lotline.llm.quality import PSEUDO_COUNT, score_quality
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, prose, split_words
from tests.support import data_folder, physical_plan


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def test_quality_metrics_match_reference(documents, frame):
    repeated = prose(25, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(49, 2),
        prose(50, 3),
        "a a a a",
        "x\n \n \nx\nx\r\n<#>\n \n ",
    ]
    texts += [
        f"{repeated} {prose(50, 4)} {repeated}",
        f"{repeated} {prose(49, 4)} {repeated}",
        prose(300_000, 5),
        "y" * 100_000,
    ]
    rows = collect_by_id(score_quality(documents(texts), frame("doc_id long", [9])))
    for doc_id, text in enumerate(texts):
        assert measures(text).items() <= rows[doc_id].asDict().items()
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)


def test_score_is_leave_one_out_mean_log_ratio(documents, frame):
    texts = ["a b a c", "a b b", "c c d", "d d a b", ""]
    trusted_ids = [0, 1]
    ngram_counts = [Counter([*text.split(), *pairwise(text.split())]) for text in texts]
    rows = collect_by_id(
        score_quality(
            documents(texts), frame("doc_id long", [*trusted_ids, 0, None, 77])
        )
    )
    for doc_id, doc_counts in enumerate(ngram_counts):
        raw = sum(ngram_counts, Counter()) - doc_counts
        target = sum((ngram_counts[i] for i in trusted_ids if i != doc_id), Counter())
        scale = target.total() / raw.total()
        log_ratios = [
            math.log((target[g] + PSEUDO_COUNT) / (raw[g] * scale + PSEUDO_COUNT))
            for g in doc_counts.elements()
        ]
        assert rows[doc_id].log_ratio == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1)
        )


def test_held_out_predictions_match_labels(spark):
    source = data_folder("sf0.1")
    trusted_df = queries.read_trusted_doc_ids(spark, source).filter("doc_id % 2 = 0")
    scored_df = score_quality(
        queries.read_corpus_table(spark, source), trusted_df, max_trusted=1_200
    )
    held_out_df = scored_df.join(
        queries.read_corpus_table(spark, source, "labels").filter("doc_id % 2 = 1"),
        "doc_id",
    )
    predictions_df = held_out_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rate_by_label = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05
    assert "hashpartitioning" not in physical_plan(scored_df)


def test_only_base_rules_apply_without_trusted_documents(documents, frame):
    rows = collect_by_id(
        score_quality(documents([prose(80, 1), "short"]), frame("doc_id long", []))
    )
    assert [(rows[i].log_ratio, rows[i].kept) for i in (0, 1)] == [
        (0, True),
        (0, False),
    ]
