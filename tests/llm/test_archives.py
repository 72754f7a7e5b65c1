"""Tests that ARC v1 and v2 files are converted to valid WARC files."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql.functions import col, lit

from ledgerwright.llm import arc, warc
from tests.llm.corpora import add_clashing_columns
from tests.support.comparison import rows

# All addresses and pages in this module are synthetic.
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\n\nhttp://fake.example/ 1.1.1.1 19990101000000 text/html 3\nWARC/1.0\r\n\r\n\x00\xff"


def make_arc_record(
    version, url, block, date="19961104142103", ip="192.0.2.1", kind="text/html"
):
    v2_fields = " 200 checksum - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} {ip} {date} {kind}{v2_fields} {len(block)}\n".encode() + block + b"\n"
    )


def make_version_block(version):
    block = f"{version} 0 Example\nURL IP-address ...\n".encode()
    return make_arc_record(
        version, "filedesc://crawl.arc", block, ip="0.0.0.0", kind="text/plain"
    )


def files(spark, *contents):
    file_rows = [(f"/crawl/{n}.arc", content) for n, content in enumerate(contents)]
    return add_clashing_columns(
        spark.createDataFrame(file_rows, "path string, content binary")
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("version, compress", [(1, bytes), (2, gzip.compress)])
def test_conversion_sets_types_dates_digests_and_stable_ids(
    spark, tmp_path, version, compress
):
    records = [
        make_version_block(version),
        make_arc_record(
            version, "http://a.example/my page", HTTP_HEADERS + HEADER_LIKE_PAYLOAD
        ),
        make_arc_record(
            version,
            "dns:a.example",
            b"a.example. IN A",
            "20011231235959",
            kind="text/dns",
        ),
        make_arc_record(version, "ftp://a.example/f", b"", kind="no-type"),
    ]
    converted = arc.to_warc(
        arc.read_records(files(spark, b"".join(map(compress, records))))
    )
    warc.write(converted, str(tmp_path / "out"))
    stored = warc.read(spark, str(tmp_path / "out"))

    default_date = "1996-11-04T14:21:03Z"
    assert rows(
        stored, "target_uri", "record_type", "date", "ip_address", "content_type"
    ) == [
        (None, "warcinfo", default_date, None, "text/plain"),
        ("dns:a.example", "response", "2001-12-31T23:59:59Z", "192.0.2.1", "text/dns"),
        (
            "ftp://a.example/f",
            "resource",
            default_date,
            "192.0.2.1",
            "application/octet-stream",
        ),
        (
            "http://a.example/my%20page",
            "response",
            default_date,
            "192.0.2.1",
            warc.HTTP_RESPONSE,
        ),
    ]
    assert (HTTP_HEADERS, HEADER_LIKE_PAYLOAD, digest(HEADER_LIKE_PAYLOAD)) in rows(
        stored, "http_headers", "payload", "payload_digest"
    )
    assert rows(stored.filter("error IS NULL"), *converted.columns) == rows(converted)
    record_ids = {uuid.UUID(urn.strip("<>")) for (urn,) in rows(stored, "record_id")}
    assert [record_id.version for record_id in record_ids] == [3] * 4


def test_reports_corruption_and_keeps_surrounding_valid_records(spark):
    # Deliberately corrupted archives.
    first, second = (
        make_arc_record(1, f"http://a.example/{n}", HTTP_HEADERS + b"page")
        for n in (1, 2)
    )
    corrupted = (
        make_version_block(1) + first + b"garbage\nmore garbage\n" + second + first[:-9]
    )
    records = arc.read_records(
        files(spark, corrupted, None, b"", gzip.compress(first)[:20])
    )
    assert rows(records, "archive", "error", "url") == [
        ("0.arc", None, "filedesc://crawl.arc"),
        ("0.arc", None, "http://a.example/1"),
        ("0.arc", None, "http://a.example/2"),
        ("0.arc", "bad_header", None),
        ("0.arc", "truncated", "http://a.example/1"),
        ("3.arc", "damaged_compression", None),
    ]
    assert arc.to_warc(records).count() == 3


def test_duplicate_payloads_of_at_least_min_bytes_become_revisits(spark, tmp_path):
    pages = [
        (b"same", 2003),
        (b"same", 2001),
        (b"same", 2002),
        (b"own!", 2000),
        (b"", 2000),
        (b"", 2001),
    ]
    content = b"".join(
        make_arc_record(
            1, f"http://a.example/{n}", HTTP_HEADERS + payload, f"{year}0101000000"
        )
        for n, (payload, year) in enumerate(pages)
    )
    records = add_clashing_columns(arc.to_warc(arc.read_records(files(spark, content))))
    warc.write(warc.mark_revisits(records, min_bytes=4), str(tmp_path / "out"))
    stored = warc.read(spark, str(tmp_path / "out"))
    original_id = (
        stored.filter(col("target_uri") == "http://a.example/1").first().record_id
    )
    revisits = stored.filter(col("record_type") == "revisit")
    content = ["http_headers", "payload", "payload_digest"]
    assert rows(revisits, "target_uri", "refers_to", *content) == [
        (f"http://a.example/{n}", original_id, HTTP_HEADERS, None, digest(b"same"))
        for n in (0, 2)
    ]
    tied = warc.mark_revisits(records, prefer=lit(0))
    assert rows(tied.groupBy("record_type").count()) == [
        ("response", 3),
        ("revisit", 3),
    ]


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    payloads = [b"short", b"long " * 4_000_000]
    content = b"".join(
        make_arc_record(2, "http://a.example/", HTTP_HEADERS + payload)
        for payload in payloads
    )
    warc.write(
        arc.to_warc(arc.read_records(files(spark, content))), str(tmp_path / "out")
    )
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    for member, payload in zip(filter(None, members), payloads, strict=True):
        assert member.startswith(b"WARC/1.0\r\nWARC-Type: response\r\n")
        block = HTTP_HEADERS + payload
        assert member.endswith(
            b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
        )

    # Deliberately corrupted records.
    corrupted = (
        members[0].replace(b"short", b"shirt")
        + b"junk\r\n"
        + members[0]
        + members[0][:-9]
    )
    (tmp_path / "broken.warc").write_bytes(corrupted)
    errors = rows(warc.read(spark, str(tmp_path / "broken.warc")), "error")
    assert errors == [(None,), ("bad_header",), ("truncated",), ("wrong_digest",)]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write(
        warc.mark_revisits(arc.to_warc(arc.read_records(files(spark)))),
        str(tmp_path / "out"),
    )
    assert rows(warc.read(spark, str(tmp_path / "out"))) == []
