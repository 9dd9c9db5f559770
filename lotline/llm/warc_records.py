"""Write WARC (ISO 28500) records and recover valid records from corrupt archives."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

MAX_HEADER_BYTES = 1 << 20
BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*([^\r\n]*)")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated WARC record with lowercase field names.

    For a record inside a gzip member, ``start`` and ``end`` are the member's byte offsets.
    """

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A quarantined byte range.

    For a gap inside a valid gzip member, the range covers the whole member and ``lost`` counts
    only the corrupt bytes.
    """

    start: int
    end: int
    lost: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. ``content`` holds any bytes decompressed before the failure."""

    def __init__(self, reason: str, content: bytes | bytearray = b""):
        super().__init__(reason)
        self.content = content


def build_gzip_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the length and digest of ``block`` to its header."""
    integrity_fields = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in {**fields, **integrity_fields}.items()
            ),
        ]
    )
    return gzip.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, compresslevel=4, mtime=0
    )


def compute_labelled_digest(content: bytes) -> str:
    """Return the SHA-256 digest of ``content`` formatted as a WARC digest field value."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def parse_archive(
    data: bytes, max_member_bytes: int, inflated: bool = False
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped archive and the gaps between them, in order.

    After a validation failure, parsing resumes at the next gzip member or version line that passes
    all checks. Lengths declared by a corrupt record are ignored, so adjacent records are never
    skipped. Each gap reports the first failure in its range.

    A corrupt gzip member is quarantined. If it contains multiple records, as when a whole file is
    compressed at once, the records before the failure are also yielded if a digest verifies them.
    """
    start_pattern = _VERSION_LINE if inflated else _RECORD_START_PATTERN
    position, gap_start, reason, recovered_ids = 0, 0, None, set()
    while position < len(data):
        try:
            if not inflated and data.startswith(_GZIP_MAGIC, position):
                content, end = _inflate(data, position, max_member_bytes)
                items = parse_archive(content, max_member_bytes, inflated=True)
            else:
                items = [record := _parse_record(data, position)]
                end = record.end
        except _CorruptRecordError as error:
            if reason is None:
                gap_start, reason = position, str(error)
            next_match = start_pattern.search(data, position + 1)
            end = next_match.start() if next_match else len(data)
            for record in _recover_records(bytes(error.content)):
                recovered_ids.add(record.fields["warc-record-id"])
                yield record._replace(start=position, end=end)
            position = end
            continue
        if reason is not None:
            yield Gap(gap_start, position, position - gap_start, reason)
        # Deduplicate: the scan finds a recovered record again if its gzip member stored it uncompressed.
        new_items = (
            item
            for item in items
            if isinstance(item, Gap)
            or item.fields["warc-record-id"] not in recovered_ids
        )
        yield from (item._replace(start=position, end=end) for item in new_items)
        position, reason = end, None
    if reason is not None:
        yield Gap(gap_start, position, position - gap_start, reason)


def _recover_records(content: bytes) -> Iterator[Record]:
    """Yield the digest-verified records of a corrupt gzip member, if there are at least two.

    A single record is discarded because the corruption may be in its header.
    """
    records = (
        item
        for item in parse_archive(content, len(content), inflated=True)
        if isinstance(item, Record)
    )
    verified = (
        record
        for record in records
        if _parse_digest_algorithm(_get_declared_digest(record.fields))
        in _DIGEST_ALGORITHMS
    )
    if len(first_two := list(islice(verified, 2))) == 2:
        yield from chain(first_two, verified)


def _inflate(data: bytes, position: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress and CRC-check the gzip member at ``position``, returning its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        chunk = data[position : position + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member", content)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member", content) from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("oversized gzip member", content)
        position += len(chunk)
    return bytes(content), position - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> Record:
    version_match = _VERSION_LINE.match(data, start)
    if not version_match:
        raise _CorruptRecordError("no version line")
    header_end = data.find(BLANK_LINE, start, start + MAX_HEADER_BYTES)
    if header_end < 0 or _VERSION_LINE.search(
        data, version_match.end(), header_end + 2
    ):
        raise _CorruptRecordError("unfinished header")
    fields = _parse_fields(
        data[version_match.end() : header_end].decode(errors="replace")
    )
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong content length")

    block = payload = data[block_start:block_end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    _check_digest(
        _get_declared_digest(fields),
        block if "warc-block-digest" in fields else payload,
    )
    return Record(start, block_end + len(BLANK_LINE), fields, payload)


def _parse_fields(header: str) -> dict[str, str]:
    matches = [
        _FIELD_PATTERN.fullmatch(line)
        for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    ]
    if not all(matches):
        raise _CorruptRecordError("malformed header")
    fields = {match[1].lower(): match[2].rstrip() for match in matches}
    if not all(fields.get(name) for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    return fields


def _get_declared_digest(fields: Mapping[str, str]) -> str:
    """Return the block digest, else the payload digest if the payload is complete, else an empty string."""
    has_full_payload = (
        fields["warc-type"] in ("response", "resource")
        and "warc-truncated" not in fields
    )
    return fields.get(
        "warc-block-digest",
        fields.get("warc-payload-digest", "") if has_full_payload else "",
    )


def _parse_digest_algorithm(declared_digest: str) -> str:
    return declared_digest.partition(":")[0].lower().replace("-", "")


def _check_digest(declared_digest: str, content: bytes) -> None:
    """Verify ``content`` against a hex, base32 or base64 digest. Unknown algorithms are not checked."""
    algorithm = _parse_digest_algorithm(declared_digest)
    value = declared_digest.partition(":")[2]
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            encode(digest).decode()
            for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
        )
        if all(
            value.rstrip("=").upper() != encoded.rstrip("=").upper()
            for encoded in encoded_digests
        ):
            raise _CorruptRecordError("digest mismatch")
