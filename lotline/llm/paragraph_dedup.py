"""Hash-based paragraph deduplication across a corpus.

The unit of deduplication is a line of text, normalised for case and whitespace. Units are grouped
by digest; the earliest occurrence is kept and the others are removed.

Line matching misses passages pasted into the middle of a paragraph. To catch these, the text is
also split into overlapping segments at content-defined positions (winnowing; Schleimer et al.,
2003), which are deduplicated in the same way as lines.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.batches import Columns, flat_map, sanitize_text
from lotline.llm.grouping import deduplicate_by_key, with_group_aggregates
from lotline.llm.hashing import WordBatch, find_minimizers, hash_runs
from lotline.llm.spans import remove_spans


def remove_repeated_paragraphs(
    docs: DataFrame, min_words: int = 1, passage_words: int | None = 50
) -> DataFrame:
    """Remove all but the earliest occurrence of each unit from ``text``, ordered by ``doc_id`` then offset.

    ``removed`` lists the deleted spans as code point offsets into the original text. Every line
    with at least ``min_words`` words is a unit, so blank lines never are. A repeated passage of at
    least ``passage_words`` words is detected at any position, though less than a quarter of that
    many words may remain at either end. If it is ``None``, only whole lines are compared.

    Every document is returned, even if all its text is removed; null text becomes an empty string.
    Rows with a null id are dropped, and rows are deduplicated by id.
    """
    if min_words < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("a unit needs at least one word")
    docs = deduplicate_by_key(docs)
    extract_units = partial(
        _extract_dedup_units, min_words=min_words, passage_words=passage_words
    )
    texts = docs.select(sanitize_text(), F.col("doc_id").cast("long"))
    units = flat_map(
        texts,
        extract_units,
        "digest long, checksum int, doc_id long, start int, end int, again boolean",
    )
    duplicate_units = with_group_aggregates(
        units,
        ["digest", "checksum"],
        ["doc_id"],
        "n > 1",
        n="count(*)",
        earliest="min(doc_id)",
    )
    return remove_spans(
        docs,
        duplicate_units.filter("again OR doc_id > earliest"),
        sanitize_text(),
        "text",
    )


def _extract_dedup_units(
    texts: pa.Array, ids: pa.Array, min_words: int, passage_words: int | None
) -> Columns:
    """Return each unit's 96-bit digest, its location, and whether it occurs earlier in the same document."""
    # Arrow lower-cases code points one-to-one, so code point offsets are preserved.
    words = WordBatch(pc.utf8_lower(texts))
    unit_groups = [
        _hash_lines(words, min_words),
        *([_hash_segments(words, passage_words)] if passage_words else []),
    ]
    digest, word_start, word_end, start, end = map(
        np.concatenate, zip(*unit_groups, strict=True)
    )
    text_idx = words.text[word_start]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes)])
    checksum = (prefix_sums[word_end] - prefix_sums[word_start]).astype(np.int32)

    order = np.lexsort((start, checksum, digest))
    seen_in_doc = np.zeros(len(order), bool)
    seen_in_doc[order[1:]] = np.all(
        [key[order[1:]] == key[order[:-1]] for key in (digest, checksum, text_idx)],
        axis=0,
    )

    continuation_offsets = np.flatnonzero(words.continuation_bytes())
    byte_offsets = (
        words.bounds[text_idx],
        start,
        np.minimum(end, words.bounds[text_idx + 1] - 1),
    )
    text_start, start, end = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in byte_offsets
    )
    return (
        digest.view(np.int64),
        checksum,
        ids.take(text_idx),
        start - text_start,
        end - text_start,
        seen_in_doc,
    )


def _hash_lines(words: WordBatch, min_words: int) -> Columns:
    """Return the digest, word range and byte range (newline included) of each line with at least ``min_words`` words."""
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    first_word = np.searchsorted(words.starts, line_offsets)
    word_counts = np.diff(first_word)
    line_idx = np.flatnonzero(word_counts >= min_words)
    digests = hash_runs(
        words.hashes[np.repeat(word_counts >= min_words, word_counts)],
        word_counts[line_idx],
    )
    return (
        digests,
        first_word[line_idx],
        first_word[line_idx + 1],
        line_offsets[line_idx],
        line_offsets[line_idx + 1],
    )


def _hash_segments(words: WordBatch, passage_words: int) -> Columns:
    """Like :func:`_hash_lines`, for each passage's minimum-hash segment and each text's first and last segments."""
    slack = max(passage_words // 4 - 1, 0)
    width = passage_words - slack
    first_word, digests = words.windows(width)
    text_idx = words.text[first_word]
    minimizers = find_minimizers(digests, slack + 1)
    is_selected = (first_word == words.first[text_idx]) | (
        first_word + width == words.first[text_idx + 1]
    )
    is_selected[minimizers[text_idx[: len(minimizers)] == text_idx[slack:]]] = True
    first_word = first_word[is_selected]
    return (
        digests[is_selected],
        first_word,
        first_word + width,
        words.starts[first_word],
        words.ends[first_word + width - 1],
    )
