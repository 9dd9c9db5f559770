"""Tests for reading and writing WARC archives. The pages and archive corruption in this file are synthetic."""

import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import queries, warc
from lotline.llm.__main__ import main
from lotline.llm.warc_records import Gap, Record, build_gzip_record, parse_archive
from lotline.sources.versions import get_current_version
from tests.llm.support import prose
from tests.support import assert_same_table, run_sql, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
FIELDS = {"WARC-Type": "resource", "WARC-Date": "2020-01-01T00:00:00Z"}
PAYLOADS = [
    prose(30, seed).encode() + b"\r\n\r\nWARC/1.0\r\n\x1f\x8b\x08" for seed in range(6)
]
GZIP_MEMBERS = [
    build_gzip_record({**FIELDS, "WARC-Record-ID": f"<urn:{n}>"}, payload)
    for n, payload in enumerate(PAYLOADS)
]
UNCOMPRESSED_RECORDS = list(map(gzip.decompress, GZIP_MEMBERS))


def read(data, max_bytes=1 << 20):
    entries = list(parse_archive(data, max_bytes))
    return [e.payload for e in entries if isinstance(e, Record)], [
        e for e in entries if isinstance(e, Gap)
    ]


@settings(max_examples=500)
@given(
    st.sampled_from([GZIP_MEMBERS, UNCOMPRESSED_RECORDS]),
    st.integers(0, 5),
    *[st.integers(0, 500)] * 2,
    st.binary(max_size=20),
)
def test_corrupt_record_does_not_affect_other_records(
    records, corrupt_index, offset, removed_count, inserted_bytes
):
    corrupt_record = (
        records[corrupt_index][:offset]
        + inserted_bytes
        + records[corrupt_index][offset + removed_count :]
    )
    data = b"".join(
        [*records[:corrupt_index], corrupt_record, *records[corrupt_index + 1 :]]
    )
    intact_payloads = PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :]
    assert read(data)[0] in (intact_payloads, PAYLOADS)
    ranges = [(entry.start, entry.end) for entry in parse_archive(data, 1 << 20)]
    assert [0, *(end for _, end in ranges)] == [
        *(start for start, _ in ranges),
        len(data),
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"rubbish", "no version line"),
        (UNCOMPRESSED_RECORDS[1][:40], "unfinished header"),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"WARC-Date:", b"WARC-Date "),
            "malformed header",
        ),
        (UNCOMPRESSED_RECORDS[1].replace(b"WARC-Date", b"WARC-Data"), "missing field"),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 9"),
            "wrong content length",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(PAYLOADS[1][:20], PAYLOADS[2][:20]),
            "digest mismatch",
        ),
        (GZIP_MEMBERS[1][:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(bytes(1 << 21)), "oversized gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_quarantines_exact_byte_range(damaged, reason):
    start = len(GZIP_MEMBERS[0])
    gap = Gap(start, start + len(damaged), len(damaged), reason)
    assert read(GZIP_MEMBERS[0] + damaged + UNCOMPRESSED_RECORDS[2]) == (
        [PAYLOADS[0], PAYLOADS[2]],
        [gap],
    )


def test_reports_truncated_file_and_corruption_in_multi_record_member():
    assert (
        read(GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:-3])[1][0].reason
        == "truncated gzip member"
    )
    archive = gzip.compress(
        UNCOMPRESSED_RECORDS[0] + b"rubbish" + UNCOMPRESSED_RECORDS[1]
    )
    assert read(archive) == (PAYLOADS[:2], [Gap(0, len(archive), 7, "no version line")])


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_complete_records_from_truncated_multi_record_member(level):
    truncated = gzip.compress(b"".join(UNCOMPRESSED_RECORDS[:5]), level)[:-60]
    payloads, gaps = read(GZIP_MEMBERS[5] + truncated)
    assert payloads == [PAYLOADS[5], *PAYLOADS[:4]]
    assert (gaps[0].start, gaps[0].reason) == (
        len(GZIP_MEMBERS[5]),
        "truncated gzip member",
    )
    assert gaps[-1].end == len(GZIP_MEMBERS[5] + truncated)


def test_corrupt_member_yields_only_digest_verified_records():
    payloads = [prose(400, seed).encode() for seed in range(200)]
    members = (
        build_gzip_record({**FIELDS, "WARC-Record-ID": f"<urn:{n}>"}, payload)
        for n, payload in enumerate(payloads)
    )
    uncompressed = b"".join(map(gzip.decompress, members)).replace(
        b"WARC-Block-Digest", b"Other-Field", 1
    )
    archive = bytearray(gzip.compress(uncompressed))
    archive[len(archive) // 2] ^= 0xFF
    recovered, gaps = read(bytes(archive))
    assert recovered[:80] == payloads[1:81] and set(recovered) < set(payloads[1:])
    assert [(gap.start, gap.end) for gap in gaps] == [(0, len(archive))]


def test_parses_record_from_third_party_writer():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <urn:x>\r\n"
    header += b"WARC-Date: 2020\r\nContent-Length: 23\r\n"
    header += b"Content-Type: application/http\r\nWARC-Payload-Digest: sha1:" + digest
    record = header + b"\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
    assert read(record) == ([b"body"], [])
    assert read(record.replace(b"body", b"bony"))[1][0].reason == "digest mismatch"


def test_edge_case_pages_round_trip(spark, frame, tmp_path):
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "\x00\r\n\r\nWARC/1.1\r\n",
    ]
    htmls += ["big " * 4_300_000, *["h" * 200] * 30]
    urls = [
        None,
        "",
        "http://a.example/a b\r\nWARC-Type: revisit",
        "http://a.example/WARC/1.0",
        "http://é.example/",
    ]
    rows = [(-i, urls[i % 5], html, "clash") for i, html in enumerate(htmls)]
    pages_df = frame(
        f"{PAGE_SCHEMA}, payload string", [*rows, rows[2], (None, None, "no id", None)]
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for page_id, _, html, _ in reversed(rows):
        payload = (html or "").encode()
        original_id = min(row[0] for row in rows if row[2] == html)
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id < page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert (
        collect_sorted_tuples(
            queries.archived_pages(spark, str(tmp_path), str(tmp_path / "out"))
        )
        == expected
    )
    uncompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    )
    assert uncompressed.count(b"\r\nWARC-Type: ") == len(rows)
    assert (
        warc.select_gaps(warc.scan_archives(spark, str(tmp_path / "out"))).collect()
        == []
    )


def test_cli_output_for_sample_pages_matches_reference_sql(spark, small, tmp_path):
    main(["archived_pages", "--source", small, "--result", str(tmp_path)])
    assert_same_table(
        get_current_version(spark, str(tmp_path)).read("archived_pages"),
        run_sql(queries.ARCHIVED_PAGES_SQL, small),
    )


def test_empty_table_produces_empty_archives(spark, frame, tmp_path):
    frame(PAGE_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_recovers_later_records_and_orphaned_revisits_from_corrupt_archive(
    spark, frame, tmp_path
):
    pages_df = frame(
        PAGE_SCHEMA,
        [
            (page_id, f"http://example.org/{page_id}", prose(60, page_id % 8))
            for page_id in range(10)
        ],
    )
    warc.write_archives(pages_df, str(tmp_path / "sound"))
    data = bytearray().join(
        file.read_bytes() for file in sorted((tmp_path / "sound").glob("*.warc.gz"))
    )
    (corrupt_record,) = (
        r
        for r in parse_archive(bytes(data), 1 << 20)
        if r.fields["warc-target-uri"].endswith("/1")
    )
    data[corrupt_record.start + 60] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(data)

    entries_df = warc.scan_archives(spark, str(tmp_path / "damaged.warc.gz"))
    assert collect_sorted_tuples(
        warc.select_gaps(entries_df).select("start", "end")
    ) == [(corrupt_record.start, corrupt_record.end)]
    resolved_df = warc.resolve_revisits(
        warc.select_records(entries_df), ["payload"]
    ).selectExpr("url", "string(original.payload)")
    expected = [
        (f"http://example.org/{n}", None if n == 9 else prose(60, n % 8))
        for n in range(10)
        if n != 1
    ]
    assert collect_sorted_tuples(resolved_df) == expected
