"""Write web pages as WARC archives and read them back, quarantining corrupt byte ranges."""

import gzip
import logging
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.batches import (
    BATCH_BYTES,
    Columns,
    flat_map,
    map_batches,
    rows_to_columns,
    sanitize_text,
)
from lotline.llm.grouping import deduplicate_by_key, with_group_aggregates
from lotline.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    build_gzip_record,
    compute_labelled_digest,
    parse_archive,
)
from lotline.sources.storage import change_extensions, stage

PAGE_ID_FIELD = "Lotline-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URL_SAFE_CHARS = "%!$&'()*+,/:;=?@[]#"
_ENTRY_COLUMNS = {
    "file": "string",
    "start": "long",
    "end": "long",
    "record_type": "string",
    "fields": "map<string, string>",
    "payload": "binary",
    "lost_bytes": "long",
    "damage": "string",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_file: int = 10_000,
) -> None:
    """Write one gzip member per ``(page_id, url, html)`` row to ``*.warc.gz`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id``
    gets a response record, and its duplicates get revisit records that refer to it. A null ``html``
    becomes an empty payload, a null ``url`` becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Rows with a null id are dropped, the rest are deduplicated by id, and other
    columns are ignored.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    pages = pages.select(
        sanitize_text("html").cast("binary").alias("payload"),
        "page_id",
        sanitize_text("url"),
    )
    large_pages_df = pages.filter(F.length("payload") >= min_revisit_bytes)
    digests_df = stage(
        large_pages_df.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest"),
        "digests",
    )
    duplicates_df = with_group_aggregates(
        digests_df, ["digest"], ["page_id"], "n > 1", n="count(*)", first="min(page_id)"
    )
    revisits_df = stage(
        duplicates_df.filter("page_id > first").select("page_id", "first"), "revisits"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined_df = pages.join(revisits_df, "page_id", "left").select(
        "payload", "page_id", "url", "first"
    )
    members_df = flat_map(
        joined_df, partial(_build_unterminated_members, date=date), "member binary"
    )
    # Spark's text sink writes bytes unchanged, supports any file system and commits each task once.
    writer = members_df.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    change_extensions(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def scan_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 1 << 28
) -> DataFrame:
    """Read the archives at ``path``, returning one row per valid record or quarantined gap.

    Each row has the ``file`` and a byte range in it. A record has a ``record_type``, its header
    ``fields`` and its ``payload``. A gap has ``lost_bytes`` and the failure reason in ``damage``, and
    is also logged. A task loads one archive at a time, which Spark limits to 2 GB. A gzip member
    that decompresses to more than ``max_member_bytes`` is quarantined; an empty file gives no rows.
    Records recovered from a corrupt member fall within its gap and do not reduce ``lost_bytes``.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_COLUMNS.items())
    return map_batches(
        files_df,
        partial(_scan_archive_batches, max_member_bytes=max_member_bytes),
        schema,
    )


def select_records(entries: DataFrame) -> DataFrame:
    """Select the valid records from :func:`scan_archives` output, adding their ids and ``url``."""
    fields = F.col("fields")
    is_revisit = F.col("record_type") == "revisit"
    header_columns = {
        "record_id": fields["warc-record-id"],
        "refers_to_id": F.when(is_revisit, fields["warc-refers-to"]),
        "url": fields["warc-target-uri"],
    }
    return (
        entries.filter("damage IS NULL")
        .drop("lost_bytes", "damage")
        .withColumns(header_columns)
    )


def select_gaps(entries: DataFrame) -> DataFrame:
    """Select the quarantined byte ranges from :func:`scan_archives` output."""
    return entries.filter("damage IS NOT NULL").select(
        "file", "start", "end", "lost_bytes", "damage"
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that stores each record's payload.

    A revisit resolves to the record it refers to, or to null if that record is missing. Any other
    record resolves to itself.
    """
    keyed_df = records.withColumn(
        "_holder", F.coalesce("refers_to_id", "record_id")
    ).drop("original")
    original_expr = (
        f"max(IF(record_type != 'revisit', struct({', '.join(columns)}), NULL))"
    )
    return with_group_aggregates(
        keyed_df, ["_holder"], ["record_id"], original=original_expr
    ).drop("_holder")


def _build_unterminated_members(*columns: pa.Array, date: str) -> Columns:
    """Build each page's gzip member without its final zero byte, which the sink adds as the line separator."""
    members = (
        _build_page_member(*page, date)
        for page in zip(*(column.to_pylist() for column in columns), strict=True)
    )
    # That is the high byte of the uncompressed size. From 16 MB it is nonzero, so append an empty member.
    return (
        [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ],
    )


def _build_page_member(
    payload: bytes, page_id: int, url: str, original_page_id: int | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, date),
        "WARC-Date": date,
        # Escape "WARC/" so that a URL ending in a version line is not mistaken for a truncated header.
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS).replace(
            "WARC/", "%57ARC/"
        ),
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: str(page_id),
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    if original_page_id is None:
        return build_gzip_record(fields, http_headers + BLANK_LINE + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_page_id, date),
    }
    return build_gzip_record(fields | revisit_fields, http_headers + BLANK_LINE)


def _make_record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}@{date}').urn}>"


def _scan_archive_batches(
    batches: Iterator[pa.RecordBatch], max_member_bytes: int
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path, content in (
        file for batch in batches for file in zip(*batch.columns, strict=True)
    ):
        for entry in parse_archive(content.as_py(), max_member_bytes):
            rows.append(_entry_to_row(path.as_py(), entry))
            buffered_bytes += (
                len(entry.payload) + entry.end - entry.start
                if isinstance(entry, Record)
                else 0
            )
            if buffered_bytes >= BATCH_BYTES:
                yield rows_to_columns(rows, len(_ENTRY_COLUMNS))
                rows, buffered_bytes = [], 0
    yield rows_to_columns(rows, len(_ENTRY_COLUMNS))


def _entry_to_row(path: str, entry: Record | Gap) -> tuple:
    if isinstance(entry, Record):
        return (
            path,
            entry.start,
            entry.end,
            entry.fields["warc-type"],
            entry.fields,
            entry.payload,
            None,
            None,
        )
    logging.getLogger(__name__).warning(
        "%s: quarantined bytes %d-%d (%s)", path, entry.start, entry.end, entry.reason
    )
    return path, entry.start, entry.end, None, None, None, entry.lost, entry.reason
