"""Quality filtering based on the likelihood ratio between trusted text and the raw corpus.

Both are modelled as multinomials over hashed word unigrams and bigrams (Xie et al., 2023). The
first pass counts the n-grams of all documents and the second scores them; no text is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.llm.batches import (
    Columns,
    split_batches,
    map_batches,
    unique_column_name,
    sanitize_text,
    with_arrow_columns,
)
from lotline.llm.hashing import GOLDEN, WordBatch
from lotline.sources.storage import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
PSEUDO_COUNT = 4
BUCKETS_PER_ROW = 1024

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    threshold: float = -0.2,
    buckets: int = 1 << 18,
    max_trusted: int = 200_000,
) -> DataFrame:
    """Add quality metrics, a score and a ``kept`` flag to every row of ``docs``.

    The target model is fitted on the documents whose ``doc_id`` is in ``trusted_ids``, sampled by
    hash to at most ``max_trusted`` ids. The raw model is fitted on all documents. Added columns:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text;
    - ``base_failed``: the text has fewer than 50 words, or more than half are repeated;
    - ``log_ratio``: the mean of log(target frequency / raw frequency) over the text's n-grams;
    - ``kept``: the base rules pass and ``log_ratio`` is at least ``threshold``.

    Scoring is leave-one-out, so trusted documents gain nothing from their own counts. The default
    threshold is slightly below 0, the score every document would get in a fully clean corpus.

    Null and empty texts score 0 and fail the base rules. With no trusted text, all scores are 0.
    Duplicate rows and rows with a null id are each counted and scored.
    """
    require_columns(docs, ["doc_id", "text"])
    if buckets <= 0 or buckets % BUCKETS_PER_ROW:
        raise ValueError(f"buckets must be a positive multiple of {BUCKETS_PER_ROW}")
    trusted_col = unique_column_name(docs, "_trusted")
    matched_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    trusted_sample = stage(
        matched_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted),
        "trusted",
    )
    flagged_docs = docs.join(
        F.broadcast(trusted_sample.withColumn(trusted_col, F.lit(True))),
        "doc_id",
        "left",
    )
    input_cols = [sanitize_text(), F.col(trusted_col).isNotNull()]
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _count_ngrams(flagged_docs.select(*input_cols), buckets)
    )

    def score_batch(texts: pa.Array, is_trusted: pa.Array) -> Columns:
        words = WordBatch(texts)
        return *_compute_metrics(texts, words), _compute_log_ratios(
            words, is_trusted.to_numpy(False), *broadcast_counts.value
        )

    scored = with_arrow_columns(
        flagged_docs, input_cols, score_batch, f"{_METRICS_SCHEMA}, log_ratio double"
    ).drop(trusted_col)
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= threshold),
        }
    )


def _hash_ngrams(words: WordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    first_word, bigram_hashes = words.windows(2)
    hashes = np.concatenate([words.hashes, bigram_hashes])
    return np.concatenate([words.text, words.text[first_word]]), (
        (hashes >> 32) * buckets >> 32
    ).view(np.int64)


def _count_ngrams(texts: DataFrame, buckets: int) -> np.ndarray:
    """Return n-gram counts per bucket as two rows: all texts, then trusted texts only."""
    partition_counts = map_batches(
        texts,
        partial(_count_partition_ngrams, buckets=buckets),
        "row int, counts array<long>",
    )
    # Shuffle the counts as arrays, which is far more compact than one row per bucket.
    exploded_counts = partition_counts.repartition("row").select(
        "row", F.posexplode("counts")
    )
    totals = exploded_counts.groupBy("row", "pos").sum("col").toArrow()
    row, pos, total = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(2 * buckets, np.int64)
    counts[row * BUCKETS_PER_ROW + pos] = total
    untrusted_counts, trusted_counts = counts.reshape(2, buckets)
    return np.stack([untrusted_counts + trusted_counts, trusted_counts])


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[Columns]:
    counts = np.zeros(2 * buckets, np.int64)
    for texts, is_trusted in (batch.columns for batch in split_batches(batches)):
        text_idx, bucket = _hash_ngrams(WordBatch(texts), buckets)
        np.add.at(counts, bucket + buckets * is_trusted.to_numpy(False)[text_idx], 1)
    rows = counts.reshape(-1, BUCKETS_PER_ROW)
    nonzero_rows = np.flatnonzero(rows.any(axis=1))
    yield nonzero_rows, list(rows[nonzero_rows])


def _compute_log_ratios(
    words: WordBatch,
    is_trusted: np.ndarray,
    raw_counts: np.ndarray,
    target_counts: np.ndarray,
) -> np.ndarray:
    """Return each text's mean log ratio, using leave-one-out counts.

    The target model is smoothed with a pseudo-count, and the raw model with the same pseudo-count
    scaled to its size. An n-gram that is rare in both is therefore neutral, however much their
    sizes differ.
    """
    text_idx, bucket = _hash_ngrams(words, len(raw_counts))
    num_ngrams = np.bincount(text_idx, minlength=len(is_trusted))
    text_bucket_keys, own_counts = np.unique(
        text_idx * len(raw_counts) + bucket, return_counts=True
    )
    text_idx, bucket = np.divmod(text_bucket_keys, len(raw_counts))
    target_fraction = (target_counts.sum() - num_ngrams * is_trusted) / np.maximum(
        raw_counts.sum() - num_ngrams, 1
    )
    observed = target_counts[bucket] - own_counts * is_trusted[text_idx]
    expected = (raw_counts[bucket] - own_counts) * target_fraction[text_idx]
    log_ratios = np.log((observed + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))
    return np.bincount(text_idx, own_counts * log_ratios, len(is_trusted)) / np.maximum(
        num_ngrams, 1
    )


def _compute_metrics(texts: pa.Array, words: WordBatch) -> Columns:
    word_bytes = np.bincount(words.text, words.ends - words.starts, len(texts)).astype(
        np.int64
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return (
        words.counts,
        word_bytes - words.per_text(words.continuation_bytes()),
        words.per_text(is_symbol[words.data]),
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    first_word, hashes = words.windows(REPEAT_WINDOW)
    per_text_hashes = hashes + words.text[first_word].astype(np.uint64) * GOLDEN
    repeat_starts = first_word[pd.Index(per_text_hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.text), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.text[is_repeated], minlength=len(words.counts))
