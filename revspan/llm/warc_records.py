"""Serialise WARC records (ISO 28500) and recover valid records from corrupt archives."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE.pattern)
BLANK_LINE = b"\r\n\r\n"
HEADER_LINE = re.compile(r"([\w.-]+):[ \t]*(.*)", re.ASCII)
REQUIRED_HEADERS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# Anything larger is quarantined, so a spurious version line or a decompression bomb cannot exhaust task resources.
MAX_HEADER_BYTES = 2**22
MAX_MEMBER_BYTES = 2**30
INFLATE_CHUNK_BYTES = 2**14


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset do not form a valid record."""


@dataclass(frozen=True)
class Span:
    """An archive byte range: a record with headers and payload, or a corrupt range with its error and raw bytes."""

    start: int
    stop: int
    payload: bytes
    headers: dict[str, str] = field(default_factory=dict)
    damage: str | None = None


def serialise_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialise a record, adding its content length and block digest. Headers set to ``None`` are omitted."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in (headers | integrity_headers).items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def _check_digest(digest_header: str, content: bytes) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("digest mismatch")


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    ):
        parsed = HEADER_LINE.fullmatch(line)
        # A duplicate required header indicates a truncated record followed by the next record.
        if not parsed or (
            (name := parsed[1].lower()) in REQUIRED_HEADERS and name in headers
        ):
            raise CorruptRecordError("malformed header")
        headers[name] = parsed[2].rstrip(" \t")
    if not REQUIRED_HEADERS <= headers.keys() or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise CorruptRecordError("malformed header")
    return headers


def _read_record(data: bytes, start: int) -> Span:
    if not (version := VERSION_LINE.match(data, start)):
        raise CorruptRecordError("no record start")
    headers_stop = data.find(BLANK_LINE, start, start + MAX_HEADER_BYTES)
    if headers_stop < 0:
        raise CorruptRecordError("unfinished header")
    headers = _parse_headers(data[version.end() : headers_stop])
    block_start = headers_stop + len(BLANK_LINE)
    block_stop = block_start + int(headers["content-length"])
    if not data.startswith(BLANK_LINE, block_stop):
        raise CorruptRecordError("wrong length")
    payload = block = data[block_start:block_stop]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers.get("warc-payload-digest", ""), payload)
    return Span(start, block_stop + len(BLANK_LINE), payload, headers)


def _read_gzip_member(data: bytes, start: int) -> tuple[list[Span], int]:
    decompressor, content, offset = zlib.decompressobj(wbits=31), bytearray(), start
    while not decompressor.eof:
        chunk = data[offset : offset + INFLATE_CHUNK_BYTES]
        if not chunk or len(content) > MAX_MEMBER_BYTES:
            raise CorruptRecordError(
                "oversized member" if chunk else "truncated member"
            )
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt member") from error
        offset += len(chunk)
    stop = offset - len(decompressor.unused_data)
    return [
        replace(span, start=start, stop=stop)
        for span in recover_records(bytes(content), inflate=False)
    ], stop


def recover_records(data: bytes, inflate: bool = True) -> Iterator[Span]:
    """Yield an archive's valid records and the corrupt ranges between them, in order.

    After a validation failure, scanning resumes at the next gzip member or version line. The corrupt range ends
    at the first one that passes all checks. Spans inside a gzip member report the member's byte range.
    """
    offset, gap_start, error_reason = 0, 0, None
    while offset < len(data):
        try:
            if inflate and data.startswith(GZIP_MAGIC, offset):
                spans, stop = _read_gzip_member(data, offset)
            else:
                record = _read_record(data, offset)
                spans, stop = [record], record.stop
        except CorruptRecordError as error:
            error_reason = error_reason or str(error)
            next_match = RECORD_START.search(data, offset + 1)
            offset = next_match.start() if next_match else len(data)
            continue
        if error_reason:
            yield Span(gap_start, offset, data[gap_start:offset], damage=error_reason)
        yield from spans
        offset, gap_start, error_reason = stop, stop, None
    if error_reason:
        yield Span(gap_start, offset, data[gap_start:], damage=error_reason)
