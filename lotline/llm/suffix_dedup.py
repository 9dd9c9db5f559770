"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle for every merge step. Instead, suffixes are
first partitioned so that those with a long common prefix are processed by the same task:

1. Every window of ``min_bytes`` has an anchor, its minimizer (the substring with the smallest
   hash), so equal windows have equal anchors. Consecutive windows that share an anchor form a
   fragment. A fragment with a unique anchor cannot contain a duplicate and is filtered out.
2. Fragments are shuffled by anchor. Each task computes a BWT per shard of its fragments and merges
   them. Runs of rows with a long common prefix (LCP intervals) identify the duplicates.
3. BWT symbols are up to eight bytes wide and aligned on the anchors, which makes the merge 64 times
   cheaper. The few bytes on either side of an interval are compared directly.

Hashes are only used to partition fragments. Duplicates are detected by comparing the bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm import burrows_wheeler
from lotline.llm.batches import (
    Columns,
    flatten_to_bytes,
    flat_map,
    map_groups,
    to_numpy_columns,
    sizes_to_offsets,
    find_run_boundaries,
    expand_sizes_to_indices,
    sanitize_text,
)
from lotline.llm.grouping import (
    deduplicate_by_key,
    sort_merge_join,
    with_group_aggregates,
)
from lotline.llm.hashing import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    find_minimizers,
    mix64,
    hash_windows,
)
from lotline.llm.spans import remove_spans
from lotline.sources.storage import stage

SHARD_SYMBOLS = 1 << 16
_WINDOWS_PER_BLOCK = 1 << 15
_SPAN_SCHEMA = "doc_id long, start long, end long"
_COPY_COUNT_SQL = "IF(reach > 0, 2, 1)"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, max_per_anchor: int = 30_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8. All occurrences are removed, including repeats within a document,
    but matches never cross document boundaries. Adds ``remaining``, which is binary because a
    removal may split a character, and ``removed``, the merged spans as original byte offsets.

    An anchor with more than ``max_per_anchor`` fragments is a hot key that would overload one task,
    so its windows are distributed across the cluster instead. The result is the same.

    Null texts are treated as empty. Rows with a null id are dropped, and the rest deduplicated by id.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = deduplicate_by_key(docs)
    texts_df = docs.select(sanitize_text(), F.col("doc_id").cast("long"))
    schema = "anchor long, doc_id long, start int, length int, lead int, reach int"
    locations_df = flat_map(
        texts_df, partial(_locate_fragments, min_bytes=min_bytes), schema
    )
    aggregates = {"n": "count(*)", "copies": f"sum({_COPY_COUNT_SQL})"}
    candidates_df = with_group_aggregates(
        locations_df, ["anchor"], ["doc_id", "start"], "copies > 1", **aggregates
    )
    candidates_df = stage(candidates_df.drop("copies"), "fragments")

    regular_df = candidates_df.where(F.col("n") <= max_per_anchor)
    hot_df = candidates_df.where(F.col("n") > max_per_anchor)
    spans_df = map_groups(
        _fetch_fragment_bytes(regular_df, docs),
        "anchor",
        partial(_find_repeated_spans, min_bytes=min_bytes),
        _SPAN_SCHEMA,
    )
    if not hot_df.isEmpty():
        spans_df = spans_df.union(
            _find_hot_anchor_spans(_fetch_fragment_bytes(hot_df, docs), min_bytes)
        )
    return remove_spans(docs, spans_df, sanitize_text().cast("binary"), "remaining")


def _locate_fragments(texts: pa.Array, ids: pa.Array, min_bytes: int) -> Columns:
    """Return each fragment's anchor hash, location and ``lead``, the anchor's offset within it.

    Periodic text repeats the same fragment once per period. Only the first of such a run is
    emitted, with ``reach`` set to the distance to the last.
    """
    data, offsets = flatten_to_bytes(texts)
    num_windows = max(len(data) - min_bytes + 1, 0)
    blocks = [
        _find_anchor_runs(data, start, min_bytes)
        for start in range(0, max(num_windows, 1), _WINDOWS_PER_BLOCK)
    ]
    runs = np.concatenate(blocks, axis=1)
    first_window, anchor_pos, anchor = runs[:, find_run_boundaries(runs[1])[:-1]]
    text_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
    start = np.maximum(first_window, offsets[text_idx])
    end = np.minimum(
        np.append(first_window, num_windows)[1:] + min_bytes - 1, offsets[text_idx + 1]
    )
    has_window = end - start >= min_bytes
    anchor, text_idx, start, end, anchor_pos = (
        values[has_window] for values in (anchor, text_idx, start, end, anchor_pos)
    )

    is_repeat = np.zeros(len(start) + 1, bool)
    candidates = 1 + np.flatnonzero(
        (anchor[1:] == anchor[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    content = data.tobytes()
    starts = start.tolist()
    ends = end.tolist()
    is_repeat[candidates] = [
        content[starts[i] : ends[i]] == content[starts[i - 1] : ends[i - 1]]
        for i in candidates.tolist()
    ]
    run_bounds = np.flatnonzero(~is_repeat)
    reach = start[run_bounds[1:] - 1] - start[run_bounds[:-1]]
    anchor, text_idx, start, end, anchor_pos = (
        values[run_bounds[:-1]] for values in (anchor, text_idx, start, end, anchor_pos)
    )
    return (
        anchor,
        ids.take(text_idx),
        start - offsets[text_idx],
        end - start,
        anchor_pos - start,
        reach,
    )


def _find_anchor_runs(data: np.ndarray, start: int, min_bytes: int) -> np.ndarray:
    """Return the first window, anchor position and anchor hash of each same-anchor run in a block."""
    anchor_bytes = max(min_bytes // 5, 1)
    chunk_bytes = min(anchor_bytes, 8)
    chunks = sliding_uint64(data[start : start + _WINDOWS_PER_BLOCK + min_bytes - 1])[
        :-chunk_bytes
    ]
    hashes = hash_windows(
        mix64(chunks & LOW_BYTE_MASKS[chunk_bytes]), anchor_bytes, chunk_bytes
    )
    minimizers = find_minimizers(hashes, min_bytes - anchor_bytes + 1)
    run_starts = find_run_boundaries(minimizers)[:-1]
    return np.stack(
        [
            start + run_starts,
            start + minimizers[run_starts],
            hashes[minimizers[run_starts]].view(np.int64),
        ]
    )


def _fetch_fragment_bytes(locations_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch each fragment's bytes, grouping by document so that each text is joined only once."""

    def slice_fragments(texts: pa.Array, ids: pa.Array, locations: pa.Array) -> Columns:
        data, offsets = flatten_to_bytes(texts)
        text_idx, _ = expand_sizes_to_indices(locations.value_lengths().to_numpy())
        anchor, start, length, lead, reach = (
            field.to_numpy() for field in locations.flatten().flatten()
        )
        buffer = data.tobytes()
        buffer_start = offsets[text_idx] + start
        contents = [
            buffer[a:b]
            for a, b in zip(
                buffer_start.tolist(), (buffer_start + length).tolist(), strict=True
            )
        ]
        return anchor, ids.take(text_idx), start, lead, reach, contents

    grouped_df = locations_df.groupBy("doc_id").agg(
        F.expr("collect_list(struct(anchor, start, length, lead, reach)) AS wanted")
    )
    joined_df = sort_merge_join(
        docs.select("doc_id", "text"), grouped_df, ["doc_id"]
    ).select(sanitize_text(), "doc_id", "wanted")
    return flat_map(
        joined_df,
        slice_fragments,
        "anchor long, doc_id long, start int, lead int, reach int, content binary",
    )


def _find_repeated_spans(
    fragments: pa.RecordBatch, min_bytes: int
) -> Iterator[Columns]:
    """Yield each fragment's duplicated span. Its windows all overlap, so there is at most one."""
    fragments = fragments.sort_by("doc_id")
    ids, starts, leads, reach = to_numpy_columns(
        fragments, "doc_id", "start", "lead", "reach"
    )
    encoded = fragments["content"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_rows, copies = np.unique(codes, return_index=True, return_counts=True)
    copies[codes[reach > 0]] += 1
    min_offset = np.full(len(copies), np.iinfo(np.int64).max)
    max_offset = np.full(len(copies), -1)
    for fragment_idx, offset in _find_repeated_windows(
        encoded.dictionary, leads[first_rows], copies, min_bytes
    ):
        np.minimum.at(min_offset, fragment_idx, offset)
        np.maximum.at(max_offset, fragment_idx, offset)
    matched = max_offset[codes] >= 0
    yield ids[matched], starts[matched] + min_offset[codes[matched]], starts[
        matched
    ] + reach[matched] + max_offset[codes[matched]] + min_bytes


def _find_repeated_windows(
    contents: pa.Array, leads: np.ndarray, copies: np.ndarray, min_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fragment indices and offsets of duplicate windows, given each fragment's copy count."""
    width = max(size for size in range(1, 9) if min_bytes % size == 0)
    depth = min_bytes // width - 1
    data, offsets = flatten_to_bytes(contents)
    chunks = sliding_uint64(np.pad(data, width))
    offsets = offsets + width

    aligned_starts = offsets[:-1] - (-leads % width)
    sizes = -(-(offsets[1:] - aligned_starts) // width) + 1
    fragment_idx, symbol_idx = expand_sizes_to_indices(sizes)
    byte_pos = aligned_starts[fragment_idx] + width * symbol_idx
    symbols = pd.factorize(chunks[byte_pos] & LOW_BYTE_MASKS[width])[0] + len(sizes)
    symbol_offsets = sizes_to_offsets(sizes)
    symbols[symbol_offsets[1:] - 1] = np.arange(len(sizes))

    shard_bounds = symbol_offsets[
        find_run_boundaries(symbol_offsets[:-1] // SHARD_SYMBOLS)
    ]
    shards = [
        burrows_wheeler.transform(symbols[start:end], start)
        for start, end in pairwise(shard_bounds)
    ]
    suffix_array, lcp = burrows_wheeler.merge(shards, depth)
    interval_ids = np.cumsum(lcp < depth)
    is_repeated = (
        np.bincount(interval_ids, copies[fragment_idx[suffix_array]])[interval_ids] > 1
    )
    interval_ids = interval_ids[is_repeated]
    fragment_idx = fragment_idx[suffix_array[is_repeated]]
    byte_pos = byte_pos[suffix_array[is_repeated]]

    # A window is an interval's common prefix plus `width` more bytes, split between its left and right.
    bytes_before = byte_pos - offsets[fragment_idx]
    bytes_after = offsets[fragment_idx + 1] - byte_pos - depth * width
    for left_width in range(width):
        rows = np.flatnonzero(
            (bytes_before >= left_width) & (bytes_after >= width - left_width)
        )
        left = chunks[byte_pos[rows] - left_width] & LOW_BYTE_MASKS[left_width]
        right = (
            chunks[byte_pos[rows] + depth * width] & LOW_BYTE_MASKS[width - left_width]
        )
        window_ids = pd.factorize(
            interval_ids[rows] * len(rows)
            + pd.factorize(left | right << 8 * left_width)[0]
        )[0]
        rows = rows[np.bincount(window_ids, copies[fragment_idx[rows]])[window_ids] > 1]
        yield fragment_idx[rows], bytes_before[rows] - left_width


def _find_hot_anchor_spans(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Find duplicated spans for hot anchors by grouping the distinct fragments' windows by SHA-256."""
    hashed_df = fragments.withColumn("kind", F.unhex(F.sha2("content", 256)))
    windows_df = (
        hashed_df.groupBy("kind")
        .agg(
            F.expr(f"sum({_COPY_COUNT_SQL}) AS copies"),
            F.first("content").alias("content"),
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("content") - min_bytes))
        )
        .selectExpr(
            "kind",
            "copies",
            "offset",
            f"unhex(sha2(substr(content, offset + 1, {min_bytes}), 256)) AS digest",
        )
    )
    repeated_df = with_group_aggregates(
        windows_df, ["digest"], ["kind"], "n > 1", n="sum(copies)"
    )
    extents_df = repeated_df.groupBy("kind").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    combined_df = hashed_df.select("kind", "doc_id", "start", "reach").unionByName(
        extents_df, allowMissingColumns=True
    )
    matched_df = with_group_aggregates(
        combined_df,
        ["kind"],
        ["doc_id"],
        "low >= 0",
        low="min(first)",
        high="max(last)",
    )
    return matched_df.where("doc_id IS NOT NULL").selectExpr(
        "doc_id",
        "bigint(start) + low AS start",
        f"bigint(start) + reach + high + {min_bytes} AS end",
    )
