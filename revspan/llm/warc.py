"""WARC I/O: write pages with revisit records for duplicate payloads, and recover all intact records on read.

All I/O goes through Spark's own writer and reader, so archives can be stored on any file system Spark supports
and a failed task leaves no partial file.
"""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from revspan.llm.batches import rebatch_by_size
from revspan.llm.frames import stored
from revspan.llm.warc_records import Span, serialise_record, recover_records
from revspan.operators.relational import aggregate, join_lookup
from revspan.sources.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Punctuation that is allowed in a URI and so is not percent-encoded.
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
RECORDS_PER_BATCH = 256
SPAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload": pa.binary(),
    }
)


def _serialise_page_record(page: dict, captured_at: str) -> bytes:
    is_revisit = page["original"] not in (None, page["record_key"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{UUID(page['record_key'], version=3).urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            f"<{UUID(page['original'], version=3).urn}>" if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return serialise_record(
        headers,
        HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
    )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Return a gzip member without its trailing zero byte, which Spark's text writer restores as the line separator.

    That is the most significant byte of the record's size. From 16 MiB up it is non-zero, so an empty member is appended.
    """
    member = zlib.compress(record, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 5000,
) -> None:
    """Write one gzipped record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Among duplicate payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes a response and the
    rest become revisits; null ids sort last, and ties are broken by a hash of the row. A duplicate row is written
    again with the same record id. Null html becomes an empty payload, long payloads are not truncated, and a missing
    URL becomes ``about:blank``. Empty input writes no records, and extra columns are ignored regardless of their names.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "string(url) AS url",
            "binary(nvl(html, '')) AS payload",
        )
        .selectExpr("*", "sha2(payload, 256) AS digest")
        .selectExpr(
            "*",
            "md5(concat_ws(' ', digest, nvl(string(page_id), ''), url)) AS record_key",
        )
    )
    original_expr = (
        "min(struct(page_id IS NULL, page_id, record_key)).record_key AS original"
    )
    payloads = aggregate(
        records.where(f"length(payload) >= {min_revisit_bytes}"),
        ["digest"],
        original_expr,
        "count(*) AS n",
    )
    duplicates = stored(payloads.where("n > 1").drop("n"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "payload"):
            members = [
                _gzip_without_last_byte(_serialise_page_record(page, warc_date))
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"member": members})

    members = join_lookup(records, duplicates, ["digest"], "left").mapInArrow(
        compress, "member BINARY"
    )
    members.selectExpr("string(member)").write.option(
        "maxRecordsPerFile", records_per_archive
    ).text(path, lineSep="\0")
    Folder(pages.sparkSession, path).change_suffix(".txt", ".warc.gz")


def _span_to_row(archive: str, span: Span) -> dict:
    page_id = span.headers.get("page-id", "")
    has_valid_id = (
        len(page_id) <= 20
        and page_id.removeprefix("-").isdecimal()
        and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "archive": archive,
        "start": span.start,
        "stop": span.stop,
        "damage": span.damage,
        "record_type": span.headers.get("warc-type"),
        "record_id": span.headers.get("warc-record-id"),
        "refers_to_record": span.headers.get("warc-refers-to"),
        "page_id": int(page_id) if has_valid_id else None,
        "url": span.headers.get("warc-target-uri"),
        "captured_at": span.headers.get("warc-date"),
        "payload": span.payload,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every intact record and every corrupt byte range from the plain or gzipped archives under ``path``.

    A record must pass the gzip checksum, have valid headers and match its declared length and digest. Each corrupt
    range becomes one row with the error in ``damage``, its offsets and its raw bytes as ``payload``. A task holds one
    archive in memory at a time, which Spark limits to 2 GB. An empty file produces no rows.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for spans in batched(
                    recover_records(content.as_py()), RECORDS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(
                        [_span_to_row(archive, span) for span in spans], SPAN_SCHEMA
                    )

    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(SPAN_SCHEMA)
    )


def _quarantine_corrupt_spans(spans: DataFrame, quarantine_path: str) -> None:
    corrupt_spans = spans.where("damage IS NOT NULL").select(
        "archive", "start", "stop", "damage", "content"
    )
    corrupt_spans.write.parquet(quarantine_path, "append")


def _resolve_revisits(
    spans: DataFrame, record_cols: list[str], inherited_cols: list[str]
) -> DataFrame:
    """Return responses and revisits, filling each revisit's ``inherited_cols`` from the response it ``refers_to``."""
    responses = spans.where("record_type = 'response'")
    revisits = spans.where("record_type = 'revisit'")
    target_ids = revisits.selectExpr("refers_to_record AS record_id").distinct()
    target_expr = (
        f"min(struct({', '.join(inherited_cols)}, page_id AS refers_to)) AS target"
    )
    targets = aggregate(
        responses.join(target_ids, "record_id", "left_semi"),
        ["record_id AS refers_to_record"],
        target_expr,
    )
    resolved = join_lookup(revisits, targets, ["refers_to_record"], "left").select(
        *record_cols, "target.*"
    )
    return responses.select(*record_cols, *inherited_cols).unionByName(
        resolved, allowMissingColumns=True
    )


def read_pages(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Restore pages from archives in one scan, appending corrupt ranges to the Parquet table at ``quarantine_path``.

    Returns ``page_id``, ``url``, ``captured_at`` and the full ``payload`` per response or revisit, including duplicates.
    A revisit takes its response's payload, or null if the response is missing. Empty archives produce no rows.
    """
    spans = stored(read_archives(spark, path))
    _quarantine_corrupt_spans(
        spans.withColumnRenamed("payload", "content"), quarantine_path
    )
    return _resolve_revisits(
        spans, ["page_id", "url", "captured_at"], ["payload"]
    ).drop("refers_to")


def index_archives(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Index pages from archives in one scan, appending corrupt ranges to the Parquet table at ``quarantine_path``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per response or revisit.
    A revisit takes its size, digest and ``refers_to`` page id from its response; they are null if the response is missing.
    """
    spans = stored(
        read_archives(spark, path).selectExpr(
            "* EXCEPT (payload, url, captured_at)",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "IF(damage IS NULL, NULL, payload) AS content",
        )
    )
    _quarantine_corrupt_spans(spans, quarantine_path)
    pages = _resolve_revisits(
        spans, ["page_id", "record_type"], ["payload_bytes", "payload_digest"]
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
