"""Utilities for removing spans from documents and reporting their original offsets."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.batches import Columns, unique_column_name, with_arrow_columns
from lotline.llm.grouping import sort_merge_join

SPANS_TYPE = "array<struct<start: long, end: long>>"

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans. Ends are exclusive."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans[Text: (str, bytes)](text: Text, spans: list[Span]) -> list[Text]:
    """Return the parts of ``text`` before, between and after the sorted, disjoint ``spans``."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends, strict=True)]


def remove_spans(
    docs: DataFrame, spans: DataFrame, content: Column, output_col: str
) -> DataFrame:
    """Remove the ``(doc_id, start, end)`` spans from ``content``, a string or binary column.

    The remaining content is written to ``output_col``, and the merged spans to ``removed``.
    """
    spans_col = unique_column_name(docs, "_spans")
    doc_spans_df = spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias(spans_col)
    )
    joined_df = sort_merge_join(docs, doc_spans_df, ["doc_id"], "left")
    dtype = docs.select(content).dtypes[0][1]
    return with_arrow_columns(
        joined_df,
        [content, spans_col],
        _remove_spans_batch,
        f"{output_col} {dtype}, removed {SPANS_TYPE}",
    ).drop(spans_col)


def total_span_length(spans: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def _remove_spans_batch(contents: pa.Array, spans: pa.Array) -> Columns:
    merged = [merge_spans(doc_spans or ()) for doc_spans in spans.to_pylist()]
    has_spans = spans.is_valid()
    pairs = zip(
        contents.filter(has_spans).to_pylist(), filter(None, merged), strict=True
    )
    remaining = pa.array(
        [
            text[:0].join(split_around_spans(text, doc_spans))
            for text, doc_spans in pairs
        ],
        contents.type,
    )
    return pc.replace_with_mask(contents, has_spans, remaining), merged
