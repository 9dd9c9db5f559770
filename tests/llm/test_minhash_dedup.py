from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm import minhash_dedup, queries
from lotline.llm.minhash_dedup import near_duplicate_classes
from lotline.llm.shingles import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    lower_ascii,
    prose,
    reference_connected_components,
    split_words,
)
from tests.support import collect_sorted_tuples


def brute_force_dedup(texts, width, threshold_percent=80):
    shingle_sets = []
    for words in (split_words(lower_ascii(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), roots[i], roots[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.mark.parametrize("width", [4, 5])
def test_matches_brute_force_on_edge_cases_and_at_threshold(documents, width):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  B",
        "a\tb",
        "b a",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a a",
    ]
    texts += [
        numbered_words(0, 99 + width),
        numbered_words(0, 79 + width),
        numbered_words(500, 99 + width),
        numbered_words(500, 78 + width),
    ]
    texts += [numbered_words(1000 + 8 * step, 100) for step in (3, 0, 5, 1, 4, 2)]
    texts += [long_text := prose(200_000, 1), replace_words(long_text, 900, 2)]
    assert collect_sorted_tuples(
        near_duplicate_classes(documents(texts), SimilarityConfig(width))
    ) == brute_force_dedup(texts, width)


def test_large_sparse_cluster_matches_brute_force(documents, tiny_batches, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "PARTNER_GROWTH", 3)
    template = prose(160, 1)
    variants = [replace_words(template, 1 + seed % 7, seed) for seed in range(90)]
    texts = [
        *variants,
        *(replace_words(text, 3, 100 + i) for i, text in enumerate(variants)),
        *[template] * 60,
    ]
    expected = brute_force_dedup(texts, 4)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 90
    assert (
        collect_sorted_tuples(
            near_duplicate_classes(documents(texts), SimilarityConfig(4), tile_rows=20)
        )
        == expected
    )


def test_sample_corpus_matches_brute_force(spark, small):
    texts = [
        row.text
        for row in queries.read_corpus_table(spark, small).orderBy("doc_id").collect()
    ]
    assert collect_sorted_tuples(
        queries.document_near_duplicates(spark, small)
    ) == brute_force_dedup(texts, 4)


def test_half_key_collision_rate_matches_minhash_probability():
    texts = [
        numbered_words(1000 * pair, size) for pair in range(1500) for size in (100, 80)
    ]
    half_keys = np.array(SimilarityConfig(1).sketches(pa.array(texts))[2].to_pylist())
    collisions = half_keys[::2] == half_keys[1::2]
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.01)
    assert collisions.sum(axis=1).min() >= 2
