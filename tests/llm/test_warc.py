"""Test lossless WARC round trips and record recovery from deliberately corrupted archives."""

import gzip
import random
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revspan.llm import warc, warc_records
from revspan.llm.queries import warc_round_trip
from revspan.llm.warc_records import serialise_record, recover_records
from revspan.sources.inputs import create_small_dataframe
from tests.llm.made_up import generate_text

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:made-up>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
PAYLOADS = [generate_text(number, 30).encode() for number in range(4)]


def pages(spark, rows):
    df = create_small_dataframe(spark, rows, "page_id BIGINT, url STRING, html STRING")
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("payload", "digest", "original", "record_key")
        }
    )


def make_warc_records(compressed: bool) -> list[bytes]:
    records = [serialise_record(HEADERS, payload) for payload in PAYLOADS]
    return list(map(gzip.compress, records)) if compressed else records


def recover_payloads(data: bytes) -> list[bytes]:
    spans = list(recover_records(data))
    assert [0, *(span.stop for span in spans)] == [
        *(span.start for span in spans),
        len(data),
    ]
    assert all(
        span.payload == data[span.start : span.stop] for span in spans if span.damage
    )
    return [span.payload for span in spans if not span.damage]


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    shared_html = "é" * 50
    nested_record = serialise_record(HEADERS, b"inner").decode()
    html_by_id = {
        7: shared_html,
        3: shared_html,
        None: shared_html,
        4: "x" * 99,
        5: "x" * 99,
        -1: None,
        9: "",
        10: nested_record,
        11: "z" * 2**24,
    }
    rows = [
        (page_id, "http://example.com/a b\r\nPage-ID: 1", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [rows[0], rows[1], (12, None, "no url")]
    warc.write_archives(
        pages(spark, rows), str(tmp_path / "warc"), records_per_archive=4
    )
    actual = warc.index_archives(
        spark, str(tmp_path / "warc"), str(tmp_path / "gaps")
    ).collect()
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = [
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            *(("revisit", 3) if page_id in (7, None) else ("response", None)),
        )
        for page_id, payload in payloads
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert pq.read_table(tmp_path / "gaps").num_rows == 0

    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("*.warc.gz")
    ]
    assert len(archives) >= 3
    assert sum(archive.count(shared_html.encode()) for archive in archives) == 2

    restored = warc.read_pages(
        spark, str(tmp_path / "warc"), str(tmp_path / "gaps")
    ).collect()
    assert Counter((row.page_id, bytes(row.payload)) for row in restored) == Counter(
        payloads
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_single_corrupt_byte_does_not_affect_other_records(compressed):
    records = make_warc_records(compressed)
    for offset in range(len(records[0]), len(records[0]) + len(records[1])):
        data = bytearray(b"".join(records))
        data[offset] ^= 0x15
        assert recover_payloads(bytes(data)) in (PAYLOADS, [PAYLOADS[0], *PAYLOADS[2:]])


@pytest.mark.parametrize("compressed", [False, True])
def test_truncated_record_does_not_affect_other_records(compressed):
    first, second, *rest = make_warc_records(compressed)
    for size in range(1, len(second)):
        assert recover_payloads(b"".join([first, second[:size], *rest])) == [
            PAYLOADS[0],
            *PAYLOADS[2:],
        ]
        assert recover_payloads(first + second[:size]) == PAYLOADS[:1]


def test_junk_with_false_start_markers_forms_one_gap_between_records():
    junk = (
        random.Random(1).randbytes(300)
        + b"\x1f\x8b\x08 no member WARC/1.0\r\nno header\r\n\r\n"
    )
    parts = [junk, make_warc_records(True)[0], junk, make_warc_records(False)[1], junk]
    spans = list(recover_records(b"".join(parts)))
    assert [(span.start, span.stop) for span in spans] == list(
        pairwise(accumulate(map(len, parts), initial=0))
    )
    assert [span.damage for span in spans] == ["no record start", None] * 2 + [
        "no record start"
    ]


def test_supports_third_party_warc_conventions():
    digest = b32encode(sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:made-up>\r\nWARC-Date: 2024-01-01\r\n"
        b"WARC-Payload-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    assert [span.payload for span in recover_records(gzip.compress(record * 2))] == [
        b"body"
    ] * 2
    assert [
        span.damage for span in recover_records(record.replace(b"body", b"bodi"))
    ] == ["digest mismatch"]


def test_quarantines_decompression_bomb(monkeypatch):
    monkeypatch.setattr(warc_records, "MAX_MEMBER_BYTES", 10_000)
    bomb = gzip.compress(bytes(2**25))
    assert [
        span.damage for span in recover_records(bomb + make_warc_records(True)[0])
    ] == ["oversized member", None]


def test_logs_gaps_and_keeps_revisit_of_corrupt_response(spark, tmp_path):
    rows = [
        (1, "a", generate_text(1, 99)),
        (2, "b", generate_text(1, 99)),
        (3, "c", generate_text(3, 99)),
    ]
    warc.write_archives(pages(spark, rows), str(tmp_path / "warc"))
    data = bytearray(
        b"".join(path.read_bytes() for path in (tmp_path / "warc").glob("*.warc.gz"))
    )
    (corrupt_span,) = (
        span for span in recover_records(bytes(data)) if span.headers["page-id"] == "1"
    )
    data[corrupt_span.start + 50] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(data)
    actual = warc.index_archives(
        spark, str(tmp_path / "damaged.warc.gz"), str(tmp_path / "gaps")
    ).collect()
    assert sorted((row.page_id, row.payload_bytes) for row in actual) == [
        (2, None),
        (3, len(rows[2][2])),
    ]
    (gap,) = pq.read_table(tmp_path / "gaps").to_pylist()
    assert (gap["start"], gap["stop"], gap["damage"]) == (
        corrupt_span.start,
        corrupt_span.stop,
        "corrupt member",
    )
    assert gap["content"] == data[corrupt_span.start : corrupt_span.stop]

    restored = warc.read_pages(
        spark, str(tmp_path / "damaged.warc.gz"), str(tmp_path / "same gaps")
    ).collect()
    assert sorted((row.url, row.payload) for row in restored) == [
        ("b", None),
        ("c", rows[2][2].encode()),
    ]
    assert pq.read_table(tmp_path / "same gaps").to_pylist() == [gap]


def test_empty_input(spark, tmp_path):
    warc.write_archives(pages(spark, []), str(tmp_path / "warc"))
    assert (
        warc.index_archives(
            spark, str(tmp_path / "warc"), str(tmp_path / "gaps")
        ).collect()
        == []
    )
    assert (
        warc.read_pages(spark, str(tmp_path / "warc"), str(tmp_path / "gaps")).collect()
        == []
    )


def test_sample_pages_round_trip(spark, sample_dir):
    source_pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    actual = {
        row.page_id: row.payload_digest
        for row in warc_round_trip(spark, sample_dir).collect()
    }
    assert actual == {
        page["page_id"]: sha256(page["html"].encode()).hexdigest()
        for page in source_pages
    }
