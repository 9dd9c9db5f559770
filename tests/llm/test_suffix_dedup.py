import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise, takewhile

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotline.llm import burrows_wheeler, queries, suffix_dedup
from lotline.llm.suffix_dedup import remove_repeated_strings
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, replace_words, prose
from tests.support import collect_sorted_tuples


def brute_force_dedup(texts, length):
    """Yield each text's remaining bytes and removed spans after dropping repeated ``length``-byte substrings."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        yield np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), [
            (run[0], run[-1] + 1) for run in runs
        ]


def assert_matches_brute_force(documents, texts, length, **options):
    rows = collect_by_id(remove_repeated_strings(documents(texts), length, **options))
    actual = [
        (bytes(rows[i].remaining), list(map(tuple, rows[i].removed)))
        for i in range(len(texts))
    ]
    assert actual == list(brute_force_dedup(texts, length))


@given(
    st.lists(
        st.lists(st.lists(st.integers(100, 102), max_size=12), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    )
)
def test_bwt_merge_matches_naive_suffix_sort(shards):
    terminators, text, transforms = iter(range(100)), [], []
    for strings in shards:
        symbols = [
            symbol for string in strings for symbol in (*string, next(terminators))
        ]
        transforms.append(burrows_wheeler.transform(np.array(symbols), len(text)))
        text += symbols
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(list(takewhile(lambda p: p[0] == p[1], zip(text[a:], text[b:]))))
        for a, b in pairwise(suffix_array)
    ]
    positions, lcp = burrows_wheeler.merge(transforms, 20)
    assert (positions.tolist(), lcp.tolist()) == (suffix_array, [0, *expected_lcp])
    assert burrows_wheeler.merge(transforms, 2)[1].tolist() == [
        0,
        *(min(length, 2) for length in expected_lcp),
    ]


def test_repeats_around_length_threshold_match_brute_force(documents):
    texts = [*EDGE_CASE_TEXTS, "a" * 200, "b" * 201, "xyz" * 400, "é" * 150]
    for seed in range(60):
        passage = random.Random(seed).randbytes(110).hex()[: 196 + seed % 10]
        texts += [
            f"{prose(seed, seed)}<{passage}>",
            f"[{passage}]{prose(seed % 7, 99 + seed)}",
        ]
    split_text = prose(90, 500)
    texts += [
        split_text[:150],
        split_text[150:300],
        split_text,
        long_text := prose(30_000, 7),
        replace_words(long_text, 600, 8),
        long_text[:5000],
    ]
    assert_matches_brute_force(documents, texts, 200)


@pytest.mark.parametrize("length", [1, 8, 13, 20, 24])
def test_short_thresholds_on_small_alphabet_match_brute_force(
    documents, tiny_batches, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "SHARD_SYMBOLS", 30)
    rng = random.Random(length)
    assert_matches_brute_force(
        documents,
        ["".join(rng.choices("aab", k=rng.randrange(200))) for _ in range(50)],
        length,
    )


def test_skewed_anchors_match_brute_force(documents):
    passage = prose(70, 0)
    texts = [
        f"{prose(40, 2 * i + 1)} {passage[i % 9 :]} {prose(40, 2 * i + 2)}"
        for i in range(40)
    ]
    texts += [
        f"{prose(30, 200 + i)} {'over and over ' * (14 + i)}{prose(30, 300 + i)}"
        for i in range(12)
    ]
    assert_matches_brute_force(
        documents,
        [*texts, *[prose(80, 900)] * 20, *[prose(60, 901)] * 2],
        200,
        max_per_anchor=5,
    )


def test_sample_corpus_matches_brute_force(spark, small):
    texts = [
        row.text
        for row in queries.read_corpus_table(spark, small).orderBy("doc_id").collect()
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (text, (remaining, spans)) in enumerate(
            zip(texts, brute_force_dedup(texts, 200))
        )
    ]
    assert collect_sorted_tuples(queries.deduplicated_strings(spark, small)) == expected
